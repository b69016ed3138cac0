"""Product requests in the shop's own form, and the cycle that sends them.

The shop takes a product's category as ``categories``, its barcode as the
``_alg_ean`` entry of ``meta_data``, and tracks stock only with
``manage_stock``.  A field that is sent as null clears the shop's value; a field
that is not sent leaves it alone.  ``fields`` therefore names what is sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.functions.json import to_json_keep_nulls
from storebridge.functions.numbering import number_rows
from storebridge.operators import outbox as OB
from storebridge.operators import sync as S
from storebridge.plans import versions
from storebridge.session import materialize

FIELDS = ["name", "stock_quantity", "regular_price", "status", "manage_stock", "short_description",
          "low_stock_amount", "categories", "meta_data"]
COLUMNS = ["event_id", "action", "shop_id", "sku", *FIELDS, "fields"]

# Id and key of the metadata entry in which the shop keeps barcodes.
BARCODE_ID, BARCODE_KEY = 269384, "_alg_ean"


def _category(code: Column) -> Column:
    return F.array(F.struct(code.cast("int").alias("id")))


def _barcode(ean: Column) -> Column:
    return F.array(F.struct(F.lit(BARCODE_ID).cast("bigint").alias("id"), F.lit(BARCODE_KEY).alias("key"),
                            ean.alias("value")))


def whole_products(payloads: DataFrame, *keep: str) -> DataFrame:
    """Payload rows (as ``full_catalog`` gives them) as product objects with every field sent."""
    no_category = F.array().cast("array<struct<id:int>>")
    shaped = {
        "manage_stock": F.lit(True),
        "categories": F.when(F.col("category_id").isNotNull(), _category(F.col("category_id"))).otherwise(no_category),
        "meta_data": _barcode(F.col("ean")),
    }
    return payloads.select(*keep, "action", "shop_id", "sku", *[shaped.get(f, F.col(f)).alias(f) for f in FIELDS],
                           F.array(*[F.lit(f) for f in FIELDS]).alias("fields"))


def changed_products(patches: DataFrame) -> DataFrame:
    """Patches (id, shop_id, sku, changed and the patched columns) as product
    objects that send only what changed; patches without a change are left out."""
    changed = F.col("changed")
    shaped = {
        "categories": F.when(F.array_contains(changed, "category_id"), _category(F.col("category_id")))
        if "category_id" in patches.columns else F.lit(None).cast("array<struct<id:int>>"),
        "meta_data": F.when(F.array_contains(changed, "ean"), _barcode(F.col("ean")))
        if "ean" in patches.columns else F.lit(None).cast("array<struct<id:bigint,key:string,value:string>>"),
        "manage_stock": F.lit(None).cast("boolean"),
    }
    kinds = {"stock_quantity": "decimal(15,4)", "low_stock_amount": "decimal(15,4)", "regular_price": "decimal(18,2)"}
    for f in FIELDS:
        if f not in shaped:
            value = F.col(f) if f in patches.columns else F.lit(None)
            shaped[f] = value.cast(kinds.get(f, "string"))
    source = {"categories": "category_id", "meta_data": "ean"}
    sent = F.array(*[F.when(F.array_contains(changed, source.get(f, f)), F.lit(f)) for f in FIELDS])
    return patches.filter(F.size(changed) > 0).select(
        F.col("id").alias("event_id"), F.lit("update").alias("action"), "shop_id", "sku",
        *[shaped[f].alias(f) for f in FIELDS], F.filter(sent, lambda f: f.isNotNull()).alias("fields"))


def documents(objects: DataFrame, size: int = 50) -> DataFrame:
    """Product objects as JSON requests of at most ``size`` products each, one
    per row in ``value``: ``{"create": [...], "update": [...]}``.

    A product carries exactly the fields it sends, null ones included.
    """
    def member(value: Column, name: str) -> Column:
        alone = to_json_keep_nulls(F.struct(value.alias(name)))  # {"name":value}
        return F.substring(alone, F.lit(2), F.length(alone) - 2)

    create = F.col("action") == "create"
    key = F.when(create, member(F.col("sku"), "sku")).otherwise(member(F.col("shop_id"), "id"))
    sent = [F.when(F.array_contains("fields", f), member(F.col(f), f)) for f in FIELDS]
    product = F.concat(F.lit("{"), F.concat_ws(",", key, *sent), F.lit("}"))
    numbered = number_rows(objects.select("event_id", create.alias("new"), product.alias("product")), ["event_id"], 1,
                           "pos")

    def listed(which: Column) -> Column:
        items = F.array_sort(F.collect_list(F.when(which, F.struct("pos", "product"))))
        return F.array_join(F.transform(items, lambda x: x["product"]), ",")

    pages = numbered.groupBy(F.ceil(F.col("pos") / size).alias("page")).agg(
        listed(F.col("new")).alias("c"), listed(~F.col("new")).alias("u"))
    return pages.select(F.concat(F.lit('{"create":['), "c", F.lit('],"update":['), "u", F.lit("]}")).alias("value"))


def sku_documents(links: DataFrame, size: int = 50) -> DataFrame:
    """JSON requests that give shop products (``id``) their SKU (``new_sku``), at most
    ``size`` products each, one request per row in ``value``."""
    numbered = number_rows(links.select("id", F.col("new_sku").alias("sku")), ["id"], 0, "pos")
    pages = numbered.groupBy(F.floor(F.col("pos") / size).alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("id", "sku"))).alias("update"))
    return pages.select(F.to_json(F.struct("update")).alias("value"))


def product_requests(outbox: DataFrame, tables, cfg: SyncConfig = SyncConfig()) -> tuple[DataFrame, DataFrame]:
    """Everything the pending outbox changes in the shop: the product objects to
    send, and the events they settle.

    Takes the latest event of each SKU, type, operation and store.  A listed SKU
    gets one update per event that changes something; a SKU missing from the
    shop is created once, as the full sync would create it.
    """
    shop = tables.shop_products
    latest = OB.compact_outbox(outbox, None, by_store=True)
    events = materialize(latest.filter(F.col("tipo").isin(OB.PRODUCT_TYPES)))
    matches = materialize(S.match_shop(events, shop))
    decoded = materialize(OB.decode_payloads(events.filter(F.col("tipo").isin(6, 9))))
    skus = matches.select("id", "sku")
    patches = [S.product_patches(events, shop, matches, decoded), S.price_patches(events, shop, matches, decoded),
               S.stock_patches(events, shop, cfg.store, matches)]
    creates = S.safe_create_payloads(events, shop, tables.erp_products, tables.product_lines, tables.web_categories,
                                     tables.erp_stock, tables.erp_prices, cfg)
    first = S.first_create_per_sku(matches).withColumnRenamed("id", "event_id")
    objects = whole_products(creates.join(first, "sku"), "event_id").select(*COLUMNS)
    for patch in patches:
        objects = objects.unionByName(changed_products(patch.join(skus, "id")))
    return objects, events


def send_pending(spark: SparkSession, outbox: DataFrame, tables, base: str, cfg: SyncConfig = SyncConfig()) -> str:
    """Write the requests of the whole pending outbox and the outbox without the
    events they settle, as one version under ``base``; returns its folder.

    The folder holds ``objects`` (a row per product sent), ``requests`` (JSON
    documents) and ``outbox``.  If ``base`` has a version already, that one is
    returned: a run repeated after a crash sends and purges nothing twice.
    """
    done = versions.landed(spark, base)
    if done:
        return done
    objects, events = product_requests(outbox, tables, cfg)
    objects = materialize(objects)
    left = OB.remove_ids(outbox, OB.purge_outbox_bounded(outbox, events))
    return versions.land({"objects": objects, "requests": documents(objects, cfg.batch_size), "outbox": left}, base)


def shop_with_requests(shop: DataFrame, objects: DataFrame) -> DataFrame:
    """The shop catalogue after the product objects have been applied in event order.

    The last value sent for a field stays, null included.  Created products have
    no id yet, since the shop assigns it.
    """
    def last(field: str) -> Column:
        sent = F.when(F.array_contains("fields", field), F.struct("event_id", F.col(field).alias("value")))
        return F.max(sent).alias(f"_{field}")

    plain = ["name", "stock_quantity", "regular_price", "short_description", "low_stock_amount"]
    updates = objects.filter(F.col("action") == "update").groupBy(F.col("shop_id").alias("id")).agg(
        *[last(f) for f in [*plain, "categories", "meta_data"]])

    def after(field: str, column: str, value: Column) -> Column:
        return F.when(F.col(f"_{field}").isNotNull(), value).otherwise(F.col(column)).alias(column)

    order = ["id", "sku", *plain, "ean", "categories"]
    kept = shop.join(updates, "id", "left").select(
        "id", "sku", *[after(f, f, F.col(f"_{f}.value")) for f in [*plain, "categories"]],
        after("meta_data", "ean", F.get(F.col("_meta_data.value"), F.lit(0))["value"])).select(*order)
    created = objects.filter(F.col("action") == "create").select(
        F.lit(None).cast("bigint").alias("id"), "sku", *plain, F.get("meta_data", F.lit(0))["value"].alias("ean"),
        "categories")
    return kept.unionByName(created)
