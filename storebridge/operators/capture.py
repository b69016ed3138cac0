"""Change capture: outbox events from two ERP snapshots.

The ERP records changes with row triggers.  Given the previous and the current
snapshot, the same events come out of joins on the table key: a key present
only in the current snapshot is an insert, a key in both whose tracked values
differ is an update.  Deletes emit nothing.  Each snapshot side is first
reduced to one row per key by an aggregation, so the before/after join is a
co-partitioned join on that key with no skew.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storebridge.functions.json import to_json_keep_nulls
from storebridge.functions.numbering import number_rows_any_order
from storebridge.functions.text import strip_ws, text_differs, trim_spaces
from storebridge.operators.pricing import BEST_PRICE_CAPTURE_SQL, captured_prices
from storebridge.operators.snapshots import categories_by_code, current_products, lines_by_code, products_by_sku
from storebridge.sources.tables import current_rows, previous_rows

# Event types (``tipo``) of the outbox.
ERP_SALE, ERP_PURCHASE, WEB_SALE, WEB_PURCHASE, WEB_PRODUCT = 1, 2, 3, 4, 5
ERP_PRODUCT, WEB_STOCK, ERP_STOCK, ERP_PRICE, ERP_CATEGORY = 6, 7, 8, 9, 10

PAYLOAD_FIELDS = ["descripcion", "unidad", "categoria", "woocommerce_id_cat", "stockmin", "activo", "codean"]
PRODUCT_EVENT_COLUMNS = ["codigo_item", "tipo", "crud", *PAYLOAD_FIELDS]

STOCK_INSERTS_SQL = """
WITH cur AS (SELECT trim(coditm) AS i, trim(codtda) AS t, max(stock) AS stock FROM erp_stock
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock) GROUP BY 1, 2),
     prev AS (SELECT DISTINCT trim(coditm) AS i, trim(codtda) AS t FROM erp_stock
              WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock
                                     WHERE snapshot_date < (SELECT max(snapshot_date) FROM erp_stock)))
SELECT i AS codigo_item, t AS codigo_tienda, CAST(8 AS TINYINT) AS tipo, 'C' AS crud, stock
FROM cur WHERE NOT EXISTS (SELECT 1 FROM prev WHERE prev.i = cur.i AND prev.t = cur.t)
"""

STOCK_UPDATES_SQL = """
WITH cur AS (SELECT trim(coditm) AS i, trim(codtda) AS t, max(stock) AS stock FROM erp_stock
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock) GROUP BY 1, 2),
     prev AS (SELECT trim(coditm) AS i, trim(codtda) AS t, max(stock) AS stock FROM erp_stock
              WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock
                                     WHERE snapshot_date < (SELECT max(snapshot_date) FROM erp_stock))
              GROUP BY 1, 2)
SELECT cur.i AS codigo_item, cur.t AS codigo_tienda, CAST(8 AS TINYINT) AS tipo, 'U' AS crud, cur.stock
FROM cur JOIN prev ON cur.i = prev.i AND cur.t = prev.t
WHERE prev.stock IS NULL OR (cur.stock IS NOT NULL AND cur.stock <> prev.stock)
"""

_PRODUCT_PAYLOAD_SQL = """
WITH snaps AS (SELECT max(snapshot_date) AS cur,
                      (SELECT max(snapshot_date) FROM erp_products
                       WHERE snapshot_date < (SELECT max(snapshot_date) FROM erp_products)) AS prev FROM erp_products),
     cur AS (SELECT * FROM erp_products WHERE snapshot_date = (SELECT cur FROM snaps)),
     prev AS (SELECT * FROM erp_products WHERE snapshot_date = (SELECT prev FROM snaps)),
     cats AS (SELECT * FROM web_categories WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_categories)),
     payload AS (
       SELECT trim(cur.coditm) AS codigo_item, CAST(6 AS TINYINT) AS tipo, '{crud}' AS crud,
              coalesce(trim(cur.desitm), '') AS descripcion, coalesce(trim(cur.unidad), '') AS unidad,
              l.codcat AS categoria, cats.woocommerce_id AS woocommerce_id_cat, cur.stockmin,
              coalesce(cur.activo, 0) AS activo, coalesce(trim(cur.codean), '') AS codean
       FROM cur LEFT JOIN product_lines l ON rtrim(cur.codlin) = rtrim(l.codlin)
                LEFT JOIN cats ON cats.codcat = l.codcat
       WHERE {where})
SELECT * FROM payload
"""

PRODUCT_INSERTS_SQL = _PRODUCT_PAYLOAD_SQL.replace("{crud}", "C").replace(
    "{where}", "NOT EXISTS (SELECT 1 FROM prev WHERE trim(prev.coditm) = trim(cur.coditm))")

PRODUCT_UPDATES_SQL = _PRODUCT_PAYLOAD_SQL.replace("{crud}", "U").replace("{where}", """EXISTS (
         SELECT 1 FROM prev WHERE trim(prev.coditm) = trim(cur.coditm) AND (
           rtrim(coalesce(prev.desitm, '')) <> rtrim(coalesce(cur.desitm, ''))
           OR rtrim(coalesce(prev.unidad, '')) <> rtrim(coalesce(cur.unidad, ''))
           OR rtrim(coalesce(prev.codlin, '')) <> rtrim(coalesce(cur.codlin, ''))
           OR rtrim(coalesce(prev.codean, '')) <> rtrim(coalesce(cur.codean, ''))
           OR rtrim(coalesce(prev.ubicacion, '')) <> rtrim(coalesce(cur.ubicacion, ''))
           OR coalesce(prev.activo, 0) <> coalesce(cur.activo, 0)
           OR coalesce(prev.stockmin, -1) <> coalesce(cur.stockmin, -1)))""")

CATEGORY_CHANGES_SQL = """
WITH cur AS (SELECT * FROM web_categories WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_categories)),
     prev AS (SELECT * FROM web_categories WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_categories
              WHERE snapshot_date < (SELECT max(snapshot_date) FROM web_categories)))
SELECT CAST(cur.codcat AS VARCHAR) AS codigo_item, CAST(10 AS TINYINT) AS tipo,
       CASE WHEN prev.codcat IS NULL THEN 'I' ELSE 'U' END AS crud,
       coalesce(trim(cur.descat), '') AS descripcion, cur.woocommerce_id, coalesce(cur.activo, 0) AS activo
FROM cur LEFT JOIN prev ON cur.codcat = prev.codcat
WHERE prev.codcat IS NULL
   OR rtrim(coalesce(cur.descat, '')) <> rtrim(coalesce(prev.descat, ''))
   OR coalesce(cur.activo, 0) <> coalesce(prev.activo, 0)
   OR coalesce(cur.woocommerce_id, -1) <> coalesce(prev.woocommerce_id, -1)
"""

_PRICE_EVENTS_SQL = """
WITH snaps AS (SELECT max(snapshot_date) AS cur,
                      (SELECT max(snapshot_date) FROM erp_prices
                       WHERE snapshot_date < (SELECT max(snapshot_date) FROM erp_prices)) AS prev FROM erp_prices),
     known AS (SELECT DISTINCT trim(coditm) AS sku FROM erp_products
               WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     cur AS (SELECT trim(coditm) AS sku, trim(unidadvta) AS unit, tipounidad, pventa FROM erp_prices
             WHERE snapshot_date = (SELECT cur FROM snaps) AND trim(coditm) IN (SELECT sku FROM known)),
     prev AS (SELECT trim(coditm) AS sku, trim(unidadvta) AS unit, tipounidad, pventa FROM erp_prices
              WHERE snapshot_date = (SELECT prev FROM snaps)),
     best AS ({best})
SELECT cur.sku AS codigo_item, cur.unit AS unidadvta, CAST(9 AS TINYINT) AS tipo, '{crud}' AS crud,
       CASE WHEN best.precio IS NOT NULL THEN best.precio ELSE cur.pventa END AS precio,
       CASE WHEN best.precio IS NOT NULL THEN best.unidad ELSE cur.unit END AS unidad
FROM cur LEFT JOIN best ON best.coditm = cur.sku
WHERE {where}
"""

PRICE_INSERTS_SQL = _PRICE_EVENTS_SQL.replace("{crud}", "I").replace(
    "{where}", "NOT EXISTS (SELECT 1 FROM prev WHERE prev.sku = cur.sku AND prev.unit = cur.unit)")

PRICE_UPDATES_SQL = _PRICE_EVENTS_SQL.replace("{crud}", "U").replace("{where}", """EXISTS (
  SELECT 1 FROM prev WHERE prev.sku = cur.sku AND prev.unit = cur.unit
    AND (prev.pventa IS DISTINCT FROM cur.pventa OR prev.tipounidad IS DISTINCT FROM cur.tipounidad))""")

SALE_EVENTS_SQL = """
SELECT negr AS id_venta, CAST(1 AS TINYINT) AS tipo FROM erp_sales WHERE fechapro >= TIMESTAMP '2026-12-01 00:00:00'
"""


def _tipo(n: int) -> Column:
    return F.lit(n).cast("tinyint").alias("tipo")


PRICE_INSERTS_SQL = PRICE_INSERTS_SQL.replace("{best}", BEST_PRICE_CAPTURE_SQL)
PRICE_UPDATES_SQL = PRICE_UPDATES_SQL.replace("{best}", BEST_PRICE_CAPTURE_SQL)


# -- comparing snapshots --------------------------------------------------------
#
# The functions below compare the rows of a current and a previous snapshot.  With the
# columns ``by`` they compare many pairs of snapshots at once: a row meets only rows
# with the same values there, and events carry them.

def _stock_by_key(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by, strip_ws("coditm").alias("codigo_item"),
                        strip_ws("codtda").alias("codigo_tienda")).agg(F.max("stock").alias("stock"))


def _stock_events(rows: DataFrame, crud: str, by: list[str]) -> DataFrame:
    return rows.select(*by, "codigo_item", "codigo_tienda", _tipo(ERP_STOCK), F.lit(crud).alias("crud"), "stock")


def new_stock(current: DataFrame, previous: DataFrame, by: list[str] = []) -> DataFrame:
    keys = [*by, "codigo_item", "codigo_tienda"]
    return _stock_events(_stock_by_key(current, by).join(_stock_by_key(previous, by).select(*keys), keys, "left_anti"),
                         "C", by)


def changed_stock(current: DataFrame, previous: DataFrame, by: list[str] = []) -> DataFrame:
    prev = _stock_by_key(previous, by).withColumnRenamed("stock", "prev_stock")
    j = _stock_by_key(current, by).join(prev, [*by, "codigo_item", "codigo_tienda"])
    changed = F.col("prev_stock").isNull() | (F.col("stock").isNotNull() & (F.col("stock") != F.col("prev_stock")))
    return _stock_events(j.filter(changed), "U", by)


def _payload(prod: DataFrame, lines: DataFrame, categories: DataFrame, by: list[str]) -> DataFrame:
    """``product_payload`` with the category rows of the products' own snapshots."""
    lines_k = lines_by_code(lines).withColumnRenamed("codcat", "categoria")
    cats = categories_by_code(categories, by).select(*by, F.col("codcat").alias("categoria"),
                                                     F.col("woocommerce_id").alias("woocommerce_id_cat"))
    j = (prod.join(lines_k, F.rtrim(prod["codlin"]) == lines_k["line_key"], "left")
         .join(cats, [*by, "categoria"], "left"))
    return j.select(
        *by, F.col("sku").alias("codigo_item"),
        F.coalesce(trim_spaces("desitm"), F.lit("")).alias("descripcion"),
        F.coalesce(trim_spaces("unidad"), F.lit("")).alias("unidad"),
        "categoria", "woocommerce_id_cat", "stockmin",
        F.coalesce(F.col("activo"), F.lit(0)).alias("activo"),
        F.coalesce(trim_spaces("codean"), F.lit("")).alias("codean"))


def _product_events(payload: DataFrame, crud: str, by: list[str]) -> DataFrame:
    return payload.select(*by, "codigo_item", _tipo(ERP_PRODUCT), F.lit(crud).alias("crud"),
                          "descripcion", "unidad", "categoria", "woocommerce_id_cat", "stockmin", "activo", "codean")


def new_products(current: DataFrame, previous: DataFrame, lines: DataFrame, categories: DataFrame,
                 by: list[str] = []) -> DataFrame:
    fresh = products_by_sku(current, by).join(products_by_sku(previous, by).select(*by, "sku"), [*by, "sku"], "left_anti")
    return _product_events(_payload(fresh, lines, categories, by), "C", by)


def changed_products(current: DataFrame, previous: DataFrame, lines: DataFrame, categories: DataFrame,
                     by: list[str] = [], collation: str | None = None) -> DataFrame:
    cur = products_by_sku(current, by)
    prev = products_by_sku(previous, by).select(*by, "sku", *[F.col(c).alias(f"p_{c}") for c in
                                                              ["desitm", "unidad", "codlin", "codean", "ubicacion",
                                                               "activo", "stockmin"]])
    j = cur.join(prev, [*by, "sku"])
    def td(c: str) -> Column:
        return text_differs(F.col(c), F.col(f"p_{c}"), collation)
    changed = (td("desitm") | td("unidad") | td("codlin") | td("codean") | td("ubicacion")
               | (F.coalesce("activo", F.lit(0)) != F.coalesce("p_activo", F.lit(0)))
               | (F.coalesce("stockmin", F.lit(-1)) != F.coalesce("p_stockmin", F.lit(-1))))
    return _product_events(_payload(j.filter(changed).select(cur.columns), lines, categories, by), "U", by)


def _price_rows(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.select(*by, strip_ws("coditm").alias("sku"), strip_ws("unidadvta").alias("unit"),
                       "tipounidad", "pventa")


def _price_events(rows: DataFrame, prices: DataFrame, products: DataFrame, crud: str, by: list[str]) -> DataFrame:
    best = captured_prices(prices, products, by).select(
        *by, "sku", F.col("precio").alias("b_precio"), F.col("unidad").alias("b_unidad"))
    j = rows.join(best, [*by, "sku"], "left")
    use_best = F.col("b_precio").isNotNull()
    return j.select(*by, F.col("sku").alias("codigo_item"), F.col("unit").alias("unidadvta"), _tipo(ERP_PRICE),
                    F.lit(crud).alias("crud"),
                    F.when(use_best, F.col("b_precio")).otherwise(F.col("pventa")).alias("precio"),
                    F.when(use_best, F.col("b_unidad")).otherwise(F.col("unit")).alias("unidad"))


def new_prices(current: DataFrame, previous: DataFrame, products: DataFrame, by: list[str] = []) -> DataFrame:
    known = products_by_sku(products, by)
    cur = _price_rows(current, by).join(known.select(*by, "sku"), [*by, "sku"], "left_semi")
    keys = [*by, "sku", "unit"]
    fresh = cur.join(_price_rows(previous, by).select(*keys).distinct(), keys, "left_anti")
    return _price_events(fresh, current, known, "I", by)


def changed_prices(current: DataFrame, previous: DataFrame, products: DataFrame, by: list[str] = []) -> DataFrame:
    known = products_by_sku(products, by)
    cur = _price_rows(current, by).join(known.select(*by, "sku"), [*by, "sku"], "left_semi")
    prev = (_price_rows(previous, by).groupBy(*by, "sku", "unit")
            .agg(F.count_distinct(F.struct("pventa", "tipounidad")).alias("variants"),
                 F.min(F.struct("pventa", "tipounidad")).alias("p")))
    j = cur.join(prev, [*by, "sku", "unit"])
    same = F.col("pventa").eqNullSafe(F.col("p.pventa")) & F.col("tipounidad").eqNullSafe(F.col("p.tipounidad"))
    return _price_events(j.filter((F.col("variants") > 1) | ~same).select(cur.columns), current, known, "U", by)


def changed_categories(current: DataFrame, previous: DataFrame, by: list[str] = [],
                       collation: str | None = None) -> DataFrame:
    cur = categories_by_code(current, by)
    prev = categories_by_code(previous, by).select(*by, "codcat", F.lit(True).alias("known"),
                                                   *[F.col(c).alias(f"p_{c}") for c in
                                                     ["descat", "activo", "woocommerce_id"]])
    j = cur.join(prev, [*by, "codcat"], "left")
    is_new = F.col("known").isNull()
    changed = (text_differs(F.col("descat"), F.col("p_descat"), collation)
               | (F.coalesce("activo", F.lit(0)) != F.coalesce("p_activo", F.lit(0)))
               | (F.coalesce("woocommerce_id", F.lit(-1)) != F.coalesce("p_woocommerce_id", F.lit(-1))))
    return j.filter(is_new | changed).select(
        *by, F.col("codcat").cast("string").alias("codigo_item"), _tipo(ERP_CATEGORY),
        F.when(is_new, "I").otherwise("U").alias("crud"),
        F.coalesce(trim_spaces("descat"), F.lit("")).alias("descripcion"), "woocommerce_id",
        F.coalesce(F.col("activo"), F.lit(0)).alias("activo"))


# -- events of the two latest snapshots -----------------------------------------

def stock_inserts(stock: DataFrame) -> DataFrame:
    """A create event for each (SKU, store) stock row new since the previous snapshot."""
    return new_stock(current_rows(stock), previous_rows(stock))


def stock_updates(stock: DataFrame) -> DataFrame:
    """An update event for each (SKU, store) whose stock changed.

    Any row the ERP touched counts, so a null stock that stays null emits,
    while a value that turns null emits nothing (the ERP's own rule).
    """
    return changed_stock(current_rows(stock), previous_rows(stock))


def product_inserts(products: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """A create event, with its payload, for each SKU new since the previous snapshot."""
    return new_products(current_rows(products), previous_rows(products), lines, current_rows(categories))


def product_updates(products: DataFrame, lines: DataFrame, categories: DataFrame,
                    collation: str | None = None) -> DataFrame:
    """An update event for each SKU whose descriptive fields changed.

    Text compares with null as '' and trailing blanks ignored (or under
    ``collation``); the active flag with null as 0; the stock minimum by value
    with null as -1.
    """
    return changed_products(current_rows(products), previous_rows(products), lines, current_rows(categories),
                            collation=collation)


def product_payload(prod: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """The descriptive payload of product events for one-per-SKU product rows."""
    return _payload(prod, lines, current_rows(categories), [])


def encode_payloads(products: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Each current product's change payload as the JSON text the outbox stores."""
    payload = product_payload(current_products(products), lines, categories)
    return payload.select(F.col("codigo_item").alias("coditm"),
                          to_json_keep_nulls(F.struct(*PAYLOAD_FIELDS)).alias("infojson"))


def price_inserts(prices: DataFrame, products: DataFrame) -> DataFrame:
    """A price event for each current price row of a known SKU whose (SKU, unit)
    is new; it carries the SKU's best price and unit, or the row's own when
    the best price is null.  Repeated rows each emit."""
    return new_prices(current_rows(prices), previous_rows(prices), current_rows(products))


def price_updates(prices: DataFrame, products: DataFrame) -> DataFrame:
    """A price event for each current price row of a known SKU whose price or
    class differs from a previous row of the same (SKU, unit)."""
    return changed_prices(current_rows(prices), previous_rows(prices), current_rows(products))


def category_changes(categories: DataFrame, collation: str | None = None) -> DataFrame:
    """Category events: 'I' for a new category, 'U' when its name (null as '',
    trailing blanks ignored), active flag (null as 0) or shop id (null as -1)
    changed."""
    return changed_categories(current_rows(categories), previous_rows(categories), collation=collation)


def sale_events(sales: DataFrame, since: datetime = datetime(2026, 12, 1)) -> DataFrame:
    """An ERP-sale event for every counter sale recorded at or after ``since``."""
    return (sales.filter(F.col("fechapro") >= F.lit(since).cast("timestamp_ntz"))
            .select(F.col("negr").alias("id_venta"), _tipo(ERP_SALE)))


# -- the whole capture ----------------------------------------------------------

def snapshot_events(stock: tuple, products: tuple, prices: tuple, lines: DataFrame, categories: tuple,
                    by: list[str] = []) -> DataFrame:
    """All stock, product, price and category events as outbox rows without ids, from the
    (current, previous) rows of each table.  ``infojson`` is built with ``to_json`` so
    it is always valid JSON."""
    def rows(events: list[DataFrame], *payload: str) -> DataFrame:
        one = events[0] if len(events) == 1 else events[0].unionByName(events[1])
        own = set(one.columns)
        blank = lambda c, t: (F.col(c) if c in own else F.lit(None).cast(t)).alias(c)
        text = to_json_keep_nulls(F.struct(*payload)) if payload else F.lit(None).cast("string")
        return one.select(*by, "tipo", "crud", "codigo_item", blank("codigo_tienda", "string"),
                          blank("stock", "decimal(15,4)"), text.alias("infojson"))

    goods = (*products, lines, categories[0])
    return (rows([new_stock(*stock, by), changed_stock(*stock, by)])
            .unionByName(rows([new_products(*goods, by), changed_products(*goods, by)], *PAYLOAD_FIELDS))
            .unionByName(rows([new_prices(*prices, products[0], by), changed_prices(*prices, products[0], by)],
                              "precio", "unidad"))
            .unionByName(rows([changed_categories(*categories, by)], "descripcion", "woocommerce_id", "activo")))


def capture_changes(stock: DataFrame, products: DataFrame, prices: DataFrame, lines: DataFrame,
                    categories: DataFrame, outbox: DataFrame, run_time: datetime) -> DataFrame:
    """All events of the two latest snapshots as outbox rows.

    Ids continue from the outbox's largest id, distinct and consecutive; their
    order within one run carries no meaning, so they are drawn without a sort
    (see ``number_rows_any_order``).
    """
    pair = lambda t: (current_rows(t), previous_rows(t))
    events = snapshot_events(pair(stock), pair(products), pair(prices), lines, pair(categories))
    last_id = outbox.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows_any_order(events, last_id + 1, "id")
    return numbered.select("id", "tipo", "crud", "codigo_item", "codigo_tienda", "stock", "infojson",
                           F.lit(run_time).cast("timestamp_ntz").alias("fecha_transaccion"),
                           F.lit(None).cast("timestamp_ntz").alias("fecha_actualizacion_stock"))


def snapshot_pairs(table: DataFrame, after: date | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of every snapshot later than ``after`` that has one before it, and the rows
    of the one before, under the later one's date."""
    dates = table.select("snapshot_date").distinct()  # one row per snapshot
    pairs = dates.select(F.col("snapshot_date").alias("before"),
                         F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("later"))
    pairs = F.broadcast(pairs.where(F.col("later") > F.lit(after) if after else F.col("later").isNotNull()))
    rest = [c for c in table.columns if c != "snapshot_date"]
    return (table.join(pairs, F.col("snapshot_date") == F.col("later"), "left_semi"),
            table.join(pairs, F.col("snapshot_date") == F.col("before")).select(*rest, F.col("later").alias("snapshot_date")))


def missed_changes(stock: DataFrame, products: DataFrame, prices: DataFrame, lines: DataFrame,
                   categories: DataFrame, after: date | None = None) -> DataFrame:
    """The events between all neighbouring snapshots later than ``after``, each with the
    ``snapshot_date`` that shows the change.  Every table is read for all of them at once."""
    pairs = [snapshot_pairs(t, after) for t in (stock, products, prices, categories)]
    return snapshot_events(*pairs[:3], lines, pairs[3], ["snapshot_date"])


# -- outbox layout migration ----------------------------------------------------

# Text event types of the old outbox layout and their numeric codes.
OLD_EVENT_TYPES = {"server-venta": 1, "server-compra": 2, "web-venta": 3}


MIGRATE_OUTBOX_SQL = """
SELECT id, CASE trim(tipo) WHEN 'server-venta' THEN 1 WHEN 'server-compra' THEN 2 WHEN 'web-venta' THEN 3
                ELSE TRY_CAST(trim(tipo) AS TINYINT) END AS tipo,
       NULL AS crud, fecha_transaccion, NULL AS codigo_item, NULL AS codigo_tienda, NULL AS stock, NULL AS infojson,
       id_venta, NULL AS id_proforma, NULL AS ecommerce_status, fecha_actualizacion_stock
FROM old_outbox
"""


def migrate_outbox(old: DataFrame) -> DataFrame:
    """Bring an outbox in the old layout to the current one.

    Missing columns are added as null, text event types are recoded, and any
    other type text that is a number is kept as that number.
    """
    from storebridge import schemas
    recode = F.col("tipo").cast("string")
    for text, code in OLD_EVENT_TYPES.items():
        recode = F.when(F.trim(F.col("tipo").cast("string")) == text, F.lit(str(code))).otherwise(recode)
    migrated = old.withColumn("tipo", recode.try_cast("tinyint"))
    cols = []
    for name, dtype in schemas.columns(schemas.SYNC_OUTBOX):
        cols.append((F.col(name) if name in migrated.columns else F.lit(None)).cast(dtype).alias(name))
    return migrated.select(*cols)
