"""The outbox: compaction, routing, payload decoding and purging.

The outbox is the largest table and very skewed (one SKU can carry a large
share of all events), so nothing here groups rows into per-SKU lists or
windows.  Compaction is an aggregation per group, which combines map-side before
the shuffle; with a limit it takes ``max(id)`` only and fetches the few kept rows
back by id.  Everything a cycle acknowledges is bounded by the cycle's limit, so the
sets that purges test against are broadcast with a known size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storebridge.functions import json as J
from storebridge.functions.text import digits_only, sku_key, strip_ws

PRODUCT_TYPES = [6, 8, 9]
SYNC_TYPES = [6, 8, 9, 10]
CATEGORY_TYPE = 10
COMPACT_COLUMNS = ["id", "tipo", "crud", "codigo_item", "codigo_tienda", "stock", "infojson", "fecha_transaccion"]

COMPACT_OUTBOX_SQL = """
WITH e AS (SELECT *, rtrim(codigo_item) AS k FROM sync_outbox
           WHERE fecha_actualizacion_stock IS NULL AND tipo IN (6, 8, 9, 10)
             AND codigo_item IS NOT NULL AND crud IS NOT NULL),
     kept AS (SELECT max(id) AS id FROM e GROUP BY k, tipo, crud{store})
SELECT id, tipo, crud, k AS codigo_item, codigo_tienda, stock, infojson, fecha_transaccion
FROM e WHERE id IN (SELECT id FROM kept) ORDER BY id LIMIT 100
"""
COMPACT_OUTBOX_BY_STORE_SQL = COMPACT_OUTBOX_SQL.replace("{store}", ", codigo_tienda")
COMPACT_OUTBOX_SQL = COMPACT_OUTBOX_SQL.replace("{store}", "")
LATEST_EVENTS_SQL = COMPACT_OUTBOX_SQL.replace(" ORDER BY id LIMIT 100", "")

ROUTE_EVENTS_SQL = """
SELECT id, tipo,
       CASE WHEN tipo IN (6, 8, 9) THEN 'product' ELSE 'category' END AS route, trim(codigo_item) AS sku
FROM sync_outbox
WHERE fecha_actualizacion_stock IS NULL AND (
      (tipo IN (6, 8, 9) AND trim(coalesce(codigo_item, '')) <> '')
   OR (tipo = 10 AND regexp_full_match(trim(codigo_item), '[0-9]+') AND CAST(trim(codigo_item) AS HUGEINT) > 0))
"""

OUTBOX_BACKLOG_SQL = """
SELECT tipo, crud, count(*) AS n, count(DISTINCT nullif(trim(codigo_item), '')) AS n_skus,
       min(fecha_transaccion) AS oldest, max(id) AS max_id
FROM sync_outbox WHERE fecha_actualizacion_stock IS NULL GROUP BY tipo, crud
"""

LATEST_PER_SKU_SQL = """
WITH t AS (SELECT rtrim(codigo_item) AS k, max(fecha_transaccion) AS ts FROM sync_outbox
           WHERE fecha_actualizacion_stock IS NULL AND tipo IN (6, 8, 9) AND codigo_item IS NOT NULL GROUP BY 1
           ORDER BY ts DESC, k ASC LIMIT 50)
SELECT o.id, o.tipo, o.fecha_transaccion, o.codigo_tienda, o.codigo_item, o.stock,
       regexp_replace(o.codigo_item, '[^0-9]', '', 'g') AS sku_digits
FROM sync_outbox o JOIN t ON rtrim(o.codigo_item) = t.k AND o.fecha_transaccion = t.ts
"""

PURGE_OUTBOX_SQL = """
WITH a AS ({compact} ), p AS (SELECT * FROM a WHERE tipo IN (6, 8, 9))
SELECT id FROM p
UNION
SELECT id FROM sync_outbox WHERE tipo IN (6, 8, 9) AND rtrim(codigo_item) IN (SELECT codigo_item FROM p)
  AND crud IN (SELECT crud FROM p)
""".replace("{compact}", COMPACT_OUTBOX_SQL)

PURGE_OUTBOX_BOUNDED_SQL = """
WITH a AS ({compact} ), p AS (SELECT * FROM a WHERE tipo IN (6, 8, 9))
SELECT DISTINCT o.id FROM sync_outbox o JOIN p ON rtrim(o.codigo_item) = p.codigo_item AND o.tipo = p.tipo
  AND o.crud = p.crud AND o.codigo_tienda IS NOT DISTINCT FROM p.codigo_tienda AND o.id <= p.id
WHERE o.tipo IN (6, 8, 9)
""".replace("{compact}", COMPACT_OUTBOX_BY_STORE_SQL)

PURGE_BY_SKU_SQL = """
WITH l AS ({latest}), s AS (SELECT DISTINCT sku_digits FROM l WHERE sku_digits <> '')
SELECT id FROM sync_outbox WHERE tipo IN (6, 8, 9) AND rtrim(codigo_item) IN (SELECT sku_digits FROM s)
""".replace("{latest}", LATEST_PER_SKU_SQL)

CLEAN_SKUS_SQL = """
SELECT id, tipo, trim(codigo_item) AS sku, nullif(regexp_replace(codigo_item, '[^0-9]', '', 'g'), '') AS digits
FROM sync_outbox WHERE fecha_actualizacion_stock IS NULL AND tipo IN (6, 8, 9) AND trim(codigo_item) <> ''
"""


def pending(outbox: DataFrame) -> DataFrame:
    """Events not yet applied: the pending marker is null."""
    return outbox.filter(F.col("fecha_actualizacion_stock").isNull())


def item_key(c: str | Column = "codigo_item") -> Column:
    """SKU or category code as the ERP compares it: trailing blanks ignored."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def _compactable(outbox: DataFrame) -> DataFrame:
    return (pending(outbox)
            .filter(F.col("tipo").isin(SYNC_TYPES) & F.col("codigo_item").isNotNull() & F.col("crud").isNotNull()))


def latest_ids(outbox: DataFrame, by_store: bool = False) -> DataFrame:
    """The highest id of each (SKU, type, operation[, store]) group of pending events."""
    keys = [item_key().alias("k"), "tipo", "crud"] + (["codigo_tienda"] if by_store else [])
    return _compactable(outbox).groupBy(*keys).agg(F.max("id").alias("id")).select("id")


def compact_outbox(outbox: DataFrame, limit: int | None = 100, by_store: bool = False) -> DataFrame:
    """The latest pending event per (SKU, type, operation), oldest first, at most ``limit``.

    Without the store in the key a later stock event of one store hides an
    earlier one of another store; ``by_store=True`` keeps one per store.
    ``limit=None`` keeps every group (the streaming form).
    """
    if limit is None:  # too many ids to send to every task: the rows travel once, with their groups
        groups = _compactable(outbox).groupBy(item_key().alias("codigo_item"), "tipo", "crud",
                                              *([F.col("codigo_tienda").alias("store")] if by_store else []))
        newest = groups.agg(F.max(F.struct("id", "codigo_tienda", "stock", "infojson", "fecha_transaccion")).alias("r"))
        return newest.select("r.id", "tipo", "crud", "codigo_item", "r.codigo_tienda", "r.stock", "r.infojson",
                             "r.fecha_transaccion")
    kept = F.broadcast(latest_ids(outbox, by_store).orderBy("id").limit(limit))
    rows = _compactable(outbox).join(kept, "id", "left_semi")
    return rows.select("id", "tipo", "crud", item_key().alias("codigo_item"), "codigo_tienda", "stock",
                       "infojson", "fecha_transaccion")


def clean_skus(outbox: DataFrame) -> DataFrame:
    """Pending product events with their SKU in both forms that syncs compare: ``sku``, the
    trimmed text, and ``digits``, as the older sync wrote it.  Events with a blank SKU are left out."""
    events = pending(outbox).filter(F.col("tipo").isin(PRODUCT_TYPES))
    return events.select("id", "tipo", sku_key("codigo_item").alias("sku"),
                         F.nullif(digits_only("codigo_item"), F.lit("")).alias("digits")).filter(F.col("sku").isNotNull())


def route_events(outbox: DataFrame) -> DataFrame:
    """Pending events that a sync can use: product events with a SKU, category
    events whose code is a positive integer."""
    sku = strip_ws("codigo_item")
    code = F.when(sku.rlike(r"^[0-9]+$"), sku.try_cast("decimal(38,0)"))
    route = (F.when(F.col("tipo").isin(PRODUCT_TYPES) & (F.coalesce(sku, F.lit("")) != ""), "product")
             .when((F.col("tipo") == CATEGORY_TYPE) & (code > 0), "category"))
    return (pending(outbox).select("id", "tipo", route.alias("route"), sku.alias("sku"))
            .filter(F.col("route").isNotNull()))


def decode_payloads(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fields of each event's JSON payload.

    Blank, malformed or non-object text gives ``valid`` false and null fields.
    Strings are trimmed and '' becomes null; a field of the wrong JSON type is
    null.  ``keep`` names further columns of the events to carry along.
    """
    v = J.parse_strict(F.col("infojson"))
    obj = J.is_object(v)
    def t(k):
        return J.clean_text(J.text_field(v, k))

    def n(k, ty):
        return J.number_field(v, k, ty)

    return events.select(
        "id", "tipo", *(keep or []), obj.alias("valid"),
        t("descripcion").alias("descripcion"), t("unidad").alias("unidad"),
        n("categoria", "int").alias("categoria"), n("woocommerce_id_cat", "int").alias("woocommerce_id_cat"),
        n("stockmin", "decimal(15,4)").alias("stockmin"), n("activo", "int").alias("activo"),
        t("codean").alias("codean"), n("precio", "decimal(18,2)").alias("precio"),
        n("woocommerce_id", "int").alias("woocommerce_id"))


def decoded_outbox(outbox: DataFrame) -> DataFrame:
    """Decoded payloads of the outbox's product, price and category events."""
    return decode_payloads(outbox.filter(F.col("tipo").isin(6, 9, 10)))


def outbox_backlog(outbox: DataFrame) -> DataFrame:
    """Pending events per type and operation: count, distinct SKUs, oldest time, newest id."""
    sku = F.nullif(strip_ws("codigo_item"), F.lit(""))
    return (pending(outbox).groupBy("tipo", "crud")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(sku).alias("n_skus"),
                 F.min("fecha_transaccion").alias("oldest"), F.max("id").alias("max_id")))


def latest_per_sku(outbox: DataFrame, n: int = 50) -> DataFrame:
    """Every event at the newest pending time of the ``n`` most recently changed SKUs."""
    latest = (pending(outbox).filter(F.col("tipo").isin(PRODUCT_TYPES) & F.col("codigo_item").isNotNull())
              .groupBy(item_key().alias("k")).agg(F.max("fecha_transaccion").alias("ts")))
    top = F.broadcast(latest.orderBy(F.col("ts").desc(), F.col("k").asc()).limit(n))
    rows = outbox.filter(F.col("codigo_item").isNotNull())
    j = rows.join(top, (item_key() == top["k"]) & (rows["fecha_transaccion"] == top["ts"]))
    return j.select("id", "tipo", "fecha_transaccion", "codigo_tienda", "codigo_item", "stock",
                    digits_only("codigo_item").alias("sku_digits"))


def _small(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast a side only when its size is bounded by the cycle limit;
    otherwise Spark picks the join from measured sizes."""
    return F.broadcast(df) if bounded else df


def purge_by_sku(outbox: DataFrame, sent: DataFrame, bounded: bool = False) -> DataFrame:
    """Ids of every product-family event of the SKUs a legacy sync sent (``sent.sku_digits``).

    ``bounded=True`` broadcasts the SKUs; use it where their number has a limit,
    as that of ``latest_per_sku`` has."""
    skus = _small(sent.select(F.col("sku_digits").alias("k")).filter(F.col("k") != "").distinct(), bounded)
    fam = outbox.filter(F.col("tipo").isin(PRODUCT_TYPES))
    return fam.join(skus, item_key() == skus["k"], "left_semi").select("id")


def purge_outbox(outbox: DataFrame, acknowledged: DataFrame, bounded: bool = False,
                 family: list[int] = PRODUCT_TYPES) -> DataFrame:
    """Ids removed after a cycle: the acknowledged product events plus every
    product event whose SKU and whose operation each occur among them, of any
    id, so later unsent events go too.  ``bounded`` says the acknowledged set
    is limited by the cycle size; ``family`` is the event types purged together
    (product events by default, ``[10]`` for categories)."""
    ack = acknowledged.filter(F.col("tipo").isin(family))
    skus = _small(ack.select(item_key().alias("k")).distinct(), bounded)
    cruds = F.broadcast(ack.select(F.col("crud").alias("c")).distinct())  # at most the few operation codes
    fam = outbox.filter(F.col("tipo").isin(family))
    similar = (fam.join(skus, item_key() == skus["k"], "left_semi")
               .join(cruds, fam["crud"] == cruds["c"], "left_semi").select("id"))
    return ack.select("id").union(similar).distinct()


def purge_outbox_bounded(outbox: DataFrame, acknowledged: DataFrame, bounded: bool = False,
                         family: list[int] = PRODUCT_TYPES) -> DataFrame:
    """Ids removed after a cycle without losing work: events of the same SKU,
    type, operation and store as an acknowledged one and not newer than it."""
    ack = _small(acknowledged.filter(F.col("tipo").isin(family)).select(
        item_key().alias("a_k"), F.col("tipo").alias("a_tipo"), F.col("crud").alias("a_crud"),
        F.col("codigo_tienda").alias("a_store"), F.col("id").alias("a_id")), bounded)
    fam = outbox.filter(F.col("tipo").isin(family))
    cond = ((item_key() == ack["a_k"]) & (fam["tipo"] == ack["a_tipo"]) & (fam["crud"] == ack["a_crud"])
            & fam["codigo_tienda"].eqNullSafe(ack["a_store"]) & (fam["id"] <= ack["a_id"]))
    return fam.join(ack, cond, "left_semi").select("id")


def remove_ids(outbox: DataFrame, removed: DataFrame) -> DataFrame:
    """The outbox without the removed ids (write it to a new location)."""
    return outbox.join(removed.select("id"), "id", "left_anti")


def write_outbox_without(outbox: DataFrame, removed: DataFrame, path: str) -> None:
    """Write the outbox without the removed ids as a new table at ``path``;
    the input is never overwritten, so readers of it are never disturbed."""
    remove_ids(outbox, removed).write.mode("errorifexists").parquet(path)


# Shop API keys are words that start with ``ck_`` (consumer key) or ``cs_`` (secret).
API_KEY_PATTERN = r"\b(ck|cs)_\w+"


def redact_errors(errors: DataFrame, column: str = "message") -> DataFrame:
    """Mask shop API keys in a table of logged errors, keeping the key's prefix."""
    return errors.withColumn(column, F.regexp_replace(F.col(column), API_KEY_PATTERN, "$1_XXXXX"))
