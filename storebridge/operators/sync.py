"""Incremental sync: from compacted events to minimal shop requests.

The inputs here are one cycle's compacted events, bounded by the cycle limit,
so they are the small side of every join; the shop snapshot and the ERP
tables are only probed for the SKUs the cycle touches (semi joins first).
Sparse patches carry a ``changed`` array, because "leave this field alone"
and "set this field to null" are different requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.functions.text import strip_ws
from storebridge.operators.catalog import FULL_CATALOG_SQL, full_catalog, product_payloads
from storebridge.operators.outbox import (CATEGORY_TYPE, COMPACT_OUTBOX_BY_STORE_SQL, COMPACT_OUTBOX_SQL, PRODUCT_TYPES,
                                          decode_payloads, route_events)
from storebridge.operators.pricing import best_price_backfill
from storebridge.operators.snapshots import current_products

MATCH_SHOP_SQL = """
WITH c AS ({compact}),
     e AS (SELECT id, trim(codigo_item) AS sku FROM c WHERE tipo IN (6, 8, 9) AND trim(codigo_item) <> ''),
     s AS (SELECT sku, min(id) AS shop_id FROM shop_products GROUP BY sku)
SELECT e.id, e.sku, s.shop_id, CASE WHEN s.shop_id IS NULL THEN 'create' ELSE 'update' END AS action
FROM e LEFT JOIN s ON s.sku = e.sku
"""

FIRST_CREATE_PER_SKU_SQL = """
WITH m AS ({match})
SELECT sku, min(id) AS id FROM m WHERE action = 'create' GROUP BY sku
"""
MATCH_SHOP_SQL = MATCH_SHOP_SQL.replace("{compact}", COMPACT_OUTBOX_SQL)
FIRST_CREATE_PER_SKU_SQL = FIRST_CREATE_PER_SKU_SQL.replace("{match}", MATCH_SHOP_SQL)


SAFE_CREATE_PAYLOADS_SQL = """
WITH c AS ({compact}), cat AS ({catalog})
SELECT cat.sku, 'create' AS action, CAST(NULL AS BIGINT) AS shop_id, name, stock_quantity, regular_price, status,
       short_description, low_stock_amount, category_id, ean
FROM cat WHERE cat.sku IN (
  SELECT trim(codigo_item) FROM c WHERE tipo IN (6, 8, 9) AND trim(codigo_item) <> ''
    AND trim(codigo_item) NOT IN (SELECT sku FROM shop_products WHERE sku IS NOT NULL))
"""
SAFE_CREATE_PAYLOADS_SQL = SAFE_CREATE_PAYLOADS_SQL.replace("{compact}", COMPACT_OUTBOX_BY_STORE_SQL).replace(
    "{catalog}", FULL_CATALOG_SQL)


def _events_with_sku(compacted: DataFrame) -> DataFrame:
    return (compacted.filter(F.col("tipo").isin(PRODUCT_TYPES))
            .withColumn("sku", strip_ws("codigo_item")).filter(F.col("sku") != ""))


def match_shop(compacted: DataFrame, shop: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each compacted product event with the shop product whose SKU equals its
    SKU exactly (smallest id when shared): 'update' when found, else 'create'.
    ``keep`` names further columns of the events to carry along."""
    ev = _events_with_sku(compacted)
    skus = ev.select("sku").distinct()
    listed = (shop.join(skus, "sku", "left_semi").groupBy("sku").agg(F.min("id").alias("shop_id")))
    j = ev.join(listed, "sku", "left")
    return j.select("id", *(keep or []), "sku", "shop_id",
                    F.when(F.col("shop_id").isNotNull(), "update").otherwise("create").alias("action"))


def _updates_of(compacted: DataFrame, shop: DataFrame, tipo: int, matches: DataFrame | None = None,
                decoded: DataFrame | None = None) -> DataFrame:
    m = (matches if matches is not None else match_shop(compacted, shop))
    m = m.filter(F.col("action") == "update").select("id", "shop_id")
    ev = compacted.filter(F.col("tipo") == tipo).join(m, "id")
    if decoded is None:
        return decode_payloads(ev, keep=["shop_id"])
    return decoded.join(ev.select("id", "shop_id"), "id")


def _changed(fields: dict[str, Column]) -> Column:
    names = [F.when(cond, F.lit(name)) for name, cond in fields.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def product_patches(compacted: DataFrame, shop: DataFrame, matches: DataFrame | None = None,
                    decoded: DataFrame | None = None) -> DataFrame:
    """Fields a product event would change on its shop product, set only where they differ.

    ``matches`` (from ``match_shop``) and ``decoded`` (from ``decode_payloads``)
    may be passed when a cycle has them already.
    """
    d = _updates_of(compacted, shop, 6, matches, decoded)
    s = shop.select(F.col("id").alias("shop_id"), F.col("name").alias("s_name"), F.col("ean").alias("s_ean"),
                    F.col("short_description").alias("s_unit"), F.col("low_stock_amount").alias("s_min"),
                    F.col("categories").alias("s_cats"))
    j = d.join(s, "shop_id", "left")
    category = F.coalesce(F.col("woocommerce_id_cat"), F.lit(0))
    conds = {
        "name": F.col("descripcion").isNotNull() & ~F.col("descripcion").eqNullSafe(F.col("s_name")),
        "ean": ~F.col("codean").eqNullSafe(F.col("s_ean")),
        "short_description": ~F.col("unidad").eqNullSafe(F.col("s_unit")),
        "low_stock_amount": ~F.col("stockmin").eqNullSafe(F.col("s_min")),
        "category_id": ~F.coalesce(F.exists("s_cats", lambda c: c["id"] == category), F.lit(False)),
    }
    return j.select(
        "id", "shop_id",
        F.when(conds["name"], F.col("descripcion")).alias("name"),
        F.when(conds["ean"], F.coalesce(F.col("codean"), F.lit(""))).alias("ean"),
        F.when(conds["short_description"], F.coalesce(F.col("unidad"), F.lit(""))).alias("short_description"),
        F.when(conds["low_stock_amount"] & (F.col("stockmin") != 0), F.col("stockmin"))
        .cast("decimal(15,4)").alias("low_stock_amount"),
        F.when(conds["category_id"], category).cast("int").alias("category_id"),
        _changed(conds).alias("changed"))


def price_patches(compacted: DataFrame, shop: DataFrame, matches: DataFrame | None = None,
                  decoded: DataFrame | None = None) -> DataFrame:
    """The price a price event would set on its shop product, when it differs."""
    d = _updates_of(compacted, shop, 9, matches, decoded)
    s = shop.select(F.col("id").alias("shop_id"), F.col("regular_price").alias("s_price"))
    j = d.join(s, "shop_id", "left")
    precio = F.coalesce(F.col("precio"), F.lit(0)).cast("decimal(18,2)")
    differs = ~precio.eqNullSafe(F.col("s_price"))
    return j.select("id", "shop_id", F.when(differs, precio).alias("regular_price"),
                    _changed({"regular_price": differs}).alias("changed"))


def stock_patches(compacted: DataFrame, shop: DataFrame, store: str = "01",
                  matches: DataFrame | None = None) -> DataFrame:
    """The stock a stock event of the shop's store would set, when it differs.
    Stock events of other stores never patch."""
    m = (matches if matches is not None else match_shop(compacted, shop))
    m = m.filter(F.col("action") == "update").select("id", "shop_id")
    ev = compacted.filter(F.col("tipo") == 8).join(m, "id")
    s = shop.select(F.col("id").alias("shop_id"), F.col("stock_quantity").alias("s_stock"))
    j = ev.join(s, "shop_id", "left")
    differs = (F.col("codigo_tienda") == store) & ~F.col("stock").eqNullSafe(F.col("s_stock"))
    differs = F.coalesce(differs, F.lit(False))
    return j.select("id", "shop_id", F.when(differs, F.col("stock")).cast("decimal(15,4)").alias("stock_quantity"),
                    _changed({"stock_quantity": differs}).alias("changed"))


def drop_noop_patches(*patches: DataFrame) -> DataFrame:
    """One row per patched event: ``sent`` when it changes something.
    Every event is acknowledged whether sent or not."""
    rows = None
    for p in patches:
        part = p.select("id", "shop_id", (F.size("changed") > 0).alias("sent"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def first_create_per_sku(matches: DataFrame) -> DataFrame:
    """The single event that creates each SKU missing from the shop: its lowest id."""
    return matches.filter(F.col("action") == "create").groupBy("sku").agg(F.min("id").alias("id"))


def backfill_products(compacted: DataFrame, shop: DataFrame, products: DataFrame,
                      prices: DataFrame, matches: DataFrame | None = None,
                      decoded: DataFrame | None = None) -> DataFrame:
    """Create payloads of the incremental sync.

    An event without a description takes description, unit, barcode and stock
    minimum from the current product and its price from ``best_price_backfill``
    (no category); otherwise the event's own payload is used.  Stock starts at 0.
    """
    firsts = first_create_per_sku(matches if matches is not None else match_shop(compacted, shop))
    ev = compacted.join(firsts.select("id", "sku"), "id")
    d = (decoded if decoded is not None else decode_payloads(ev)).join(ev.select("id", "sku", "tipo"), ["id", "tipo"])
    skus = firsts.select("sku")
    prod = (current_products(products).join(skus, "sku", "left_semi")
            .select("sku", strip_ws("desitm").alias("p_desc"), strip_ws("unidad").alias("p_unit"),
                    strip_ws("codean").alias("p_ean"), F.col("stockmin").alias("p_min")))
    price = (best_price_backfill(prices, products).withColumnRenamed("coditm", "sku")
             .join(skus, "sku", "left_semi").select("sku", F.col("precio").alias("p_price")))
    j = d.join(prod, "sku", "left").join(price, "sku", "left")
    backfill = F.col("descripcion").isNull()

    def pick(erp: str, own: Column) -> Column:
        return F.when(backfill, F.col(erp)).otherwise(own)

    fields = j.select(
        "sku", "id",
        pick("p_desc", F.col("descripcion")).alias("name"),
        F.lit(0).alias("stock"),
        pick("p_price", F.when(F.col("tipo") == 9, F.col("precio"))).alias("price"),
        pick("p_min", F.col("stockmin")).alias("stockmin"),
        pick("p_unit", F.col("unidad")).alias("unit"),
        F.when(backfill, F.lit(None).cast("int")).otherwise(F.col("woocommerce_id_cat")).alias("category"),
        pick("p_ean", F.col("codean")).alias("ean"))
    return product_payloads(fields).select(
        "sku", "id", "name", "regular_price", "status", "short_description", "low_stock_amount", "category_id",
        "ean", "stock_quantity")


def safe_create_payloads(compacted: DataFrame, shop: DataFrame, products: DataFrame, lines: DataFrame,
                         categories: DataFrame, stock: DataFrame, prices: DataFrame,
                         cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Complete create payloads for SKUs missing from the shop, built exactly as
    the full sync builds them (real stock, category and price)."""
    ev = _events_with_sku(compacted)
    missing = ev.join(shop.select("sku"), "sku", "left_anti").select("sku").distinct()
    rows = full_catalog(products, lines, categories, stock, prices, shop, cfg, only_skus=missing)
    return rows.select("sku", F.lit("create").alias("action"), F.lit(None).cast("bigint").alias("shop_id"),
                       "name", "stock_quantity", "regular_price", "status", "short_description",
                       "low_stock_amount", "category_id", "ean")


def category_payloads(compacted: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """The category upsert payload: one entry per compacted category event with a name."""
    cats = compacted.filter(F.col("tipo") == CATEGORY_TYPE)
    routed = route_events(cats.withColumn("fecha_actualizacion_stock", F.lit(None)))
    cats = cats.join(routed.select("id"), "id", "left_semi")
    d = (decode_payloads(cats, keep=["codigo_item"]) if decoded is None
         else decoded.join(cats.select("id", "codigo_item"), "id"))
    return d.filter(F.col("descripcion").isNotNull()).select(
        "id", strip_ws("codigo_item").try_cast("int").alias("cod_cat_local"),
        F.col("descripcion").alias("name"), F.col("woocommerce_id").alias("shop_id"))


def apply_category_replies(categories: DataFrame, payloads: DataFrame, replies: DataFrame) -> DataFrame:
    """Shop ids from category upsert replies, and the event each one acknowledges.

    The newest reply that has an id and no error sets the category's shop id and
    acknowledges the first (lowest id) sent event of that category.  Returns one
    row per current category: codcat, woocommerce_id (new or as before), acked_id.
    """
    given = (replies.filter(F.col("error").isNull() & (F.col("id") != 0)).groupBy("cod_cat_local")
             .agg(F.max_by("id", F.struct("replied_at", "reply_id")).alias("reply_id")))
    first = payloads.groupBy("cod_cat_local").agg(F.min("id").alias("event_id"))
    told = given.join(first, "cod_cat_local", "left").withColumnRenamed("cod_cat_local", "codcat")
    return categories.select("codcat", "woocommerce_id").join(told, "codcat", "left").select(
        "codcat", F.coalesce("reply_id", "woocommerce_id").cast("int").alias("woocommerce_id"),
        F.col("event_id").alias("acked_id"))


def check_replies(replies: DataFrame) -> DataFrame:
    """A request succeeds only when the shop's reply lists as many results as were sent."""
    def total(a: str, b: str) -> Column:
        return F.coalesce(F.array_size(a), F.lit(0)) + F.coalesce(F.array_size(b), F.lit(0))

    counted = replies.select("request_id", "sync", total("sent_create", "sent_update").alias("n_sent"),
                             total("created", "updated").alias("n_replied"))
    return counted.withColumn("ok", (F.col("n_replied") > 0) & (F.col("n_replied") == F.col("n_sent")))
