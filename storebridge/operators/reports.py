"""Operator reports: short listings read straight from the ERP tables.

Each listing is a filter followed by a sort and a limit, which Spark runs as a
distributed top-k (``TakeOrderedAndProject``): every task keeps only its own
best n rows, so no task ever sorts a whole table.  Every sort ends on a unique
key so that ties come back the same way on every run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storebridge.functions.text import strip_ws
from storebridge.operators.catalog import sku_map
from storebridge.session import materialize
from storebridge.sources.tables import current_rows

MAX_ROWS = 1000  # listings never return more than this many rows

TOP_PRODUCTS_SQL = """
SELECT trim(coditm) AS coditm, codlin, codean, unidad, desitm FROM erp_products
WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)
ORDER BY CAST(trim(coditm) AS DECIMAL(38,0)) DESC, trim(coditm) DESC LIMIT 250
"""

RECENT_SALES_SQL = """
SELECT * FROM erp_sales WHERE codtda = '01' AND fechapro > TIMESTAMP '2023-11-30 08:00:00'
ORDER BY fechapro DESC, negr DESC LIMIT 50
"""

RECENT_PROFORMAS_SQL = """
SELECT * FROM erp_proformas WHERE codtda = '01' ORDER BY fechapro DESC, negr DESC LIMIT 50
"""

RECENT_RATES_SQL = """
SELECT * FROM exchange_rates ORDER BY fecha DESC, oficial DESC NULLS LAST, paralelo DESC NULLS LAST LIMIT 50
"""

LATEST_OFFICIAL_RATE_SQL = """
SELECT fecha, oficial FROM exchange_rates ORDER BY fecha DESC, oficial DESC NULLS LAST LIMIT 1
"""

EXPORT_IN_STOCK_SQL = """
SELECT trim(coditm) AS coditm FROM erp_stock
WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock) AND trim(codtda) = '01' AND stock > 0
"""


STORE_STOCK_SUMMARY_SQL = """
SELECT trim(codtda) AS store, count(DISTINCT trim(coditm)) FILTER (WHERE stock > 0) AS skus_in_stock,
       coalesce(sum(stock) FILTER (WHERE stock > 0), 0) AS units_in_stock,
       count(*) FILTER (WHERE stock < 0) AS negative_rows, count(*) FILTER (WHERE stock IS NULL) AS null_rows
FROM erp_stock WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_stock) GROUP BY 1
"""

QUOTATION_GAPS_SQL = """
WITH numbers AS (
    SELECT id_proforma AS negr, 'ledger' AS src FROM sync_outbox WHERE tipo = 3
    UNION ALL SELECT negr, 'header' FROM erp_proformas
    UNION ALL SELECT negr, 'line' FROM erp_proforma_lines),
counts AS (
    SELECT negr, count(*) FILTER (WHERE src = 'ledger') AS ledger_rows,
           count(*) FILTER (WHERE src = 'header') AS header_rows,
           count(*) FILTER (WHERE src = 'line') AS line_rows
    FROM numbers WHERE negr IS NOT NULL GROUP BY negr)
SELECT negr, 'ledger_without_header' AS issue, ledger_rows, header_rows, line_rows FROM counts
WHERE ledger_rows > 0 AND header_rows = 0
UNION ALL SELECT negr, 'lines_without_header', ledger_rows, header_rows, line_rows FROM counts
WHERE line_rows > 0 AND header_rows = 0
UNION ALL SELECT negr, 'header_without_lines', ledger_rows, header_rows, line_rows FROM counts
WHERE header_rows > 0 AND line_rows = 0
UNION ALL SELECT negr, 'repeated_header', ledger_rows, header_rows, line_rows FROM counts
WHERE header_rows > 1
"""

MONTHLY_SALES_SQL = """
WITH r AS (SELECT fecha, max(oficial) AS oficial FROM exchange_rates WHERE oficial > 0 GROUP BY 1),
     s AS (SELECT trim(codtda) AS store, CAST(date_trunc('month', fechapro) AS DATE) AS month, pventa,
                  CAST(fechapro AS DATE) AS day FROM erp_sales),
     j AS (SELECT s.*, r.oficial FROM s ASOF LEFT JOIN r ON s.day >= r.fecha),
     m AS (SELECT store, month, count(*) AS sales, sum(pventa) AS gross, coalesce(sum(CAST(pventa AS DOUBLE) / oficial), 0) AS gross_usd,
                  count(*) FILTER (WHERE oficial IS NULL) AS unrated
           FROM j GROUP BY GROUPING SETS ((store, month), (month)))
SELECT m.*, b.gross AS gross_year_before
FROM m LEFT JOIN m b ON m.store IS NOT DISTINCT FROM b.store AND b.month = m.month - INTERVAL 1 YEAR
"""

CROSS_SELLS_SQL = """
WITH listed AS (SELECT DISTINCT trim(p.coditm) AS sku, s.id FROM erp_products p
                JOIN (SELECT trim(sku) AS sku, min(id) AS id FROM shop_products GROUP BY 1) s ON s.sku = trim(p.coditm)
                WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     q AS (SELECT DISTINCT negr, trim(coditm) AS sku FROM erp_proforma_lines WHERE trim(coditm) IN (SELECT sku FROM listed)),
     n AS (SELECT sku, count(*) AS n FROM q GROUP BY 1),
     t AS (SELECT a.sku, b.sku AS other_sku, count(*) AS together FROM q a JOIN q b ON a.negr = b.negr AND a.sku <> b.sku GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY together DESC, other_sku) AS rank FROM t)
SELECT sku, rank, l.id AS shop_id, other_sku, o.id AS other_id, together, together / n.n AS share
FROM r JOIN n USING (sku) JOIN listed l USING (sku) JOIN listed o ON o.sku = other_sku WHERE rank <= 5
"""


def rate_by_day(rates: DataFrame, days: DataFrame) -> DataFrame:
    """The official exchange rate in force on each of ``days``: the newest positive one up
    to that day, null before the first.  Both tables have a row per day at most, so one
    task can order them."""
    known = rates.filter(F.col("oficial") > 0).groupBy(F.col("fecha").alias("day")).agg(F.max("oficial").alias("rate"))
    line = days.select("day").distinct().join(known, "day", "full")
    return materialize(line.select("day", F.last("rate", True).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("rate")))


def monthly_sales(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales per store and month, and per month over all stores (``store`` null), in local
    currency and in dollars, beside the same month a year earlier.

    Sales before the first exchange rate add nothing in dollars and are counted as ``unrated``.
    """
    daily = materialize(sales.groupBy(strip_ws("codtda").alias("store"), F.to_date("fechapro").alias("day")).agg(
        F.count("*").alias("sales"), F.sum("pventa").alias("gross")))
    rated = daily.join(rate_by_day(rates, daily), "day").withColumns({
        "month": F.trunc("day", "month"), "usd": F.col("gross").cast("double") / F.col("rate").cast("double")})

    def totals(rows: DataFrame, store) -> DataFrame:
        return rows.groupBy(store.alias("store"), "month").agg(
            F.sum("sales").alias("sales"), F.sum("gross").cast("decimal(28,2)").alias("gross"),
            F.coalesce(F.sum("usd"), F.lit(0.0)).alias("gross_usd"),
            F.sum(F.when(F.col("rate").isNull(), F.col("sales")).otherwise(0)).alias("unrated"))

    months = materialize(totals(rated, F.col("store")).unionByName(totals(rated, F.lit(None).cast("string"))))
    before = months.select(F.col("store").alias("of"), F.add_months("month", 12).alias("later"), F.col("gross").alias("gross_year_before"))
    return months.join(before, F.col("store").eqNullSafe(F.col("of")) & (F.col("month") == F.col("later")), "left").drop("of", "later")


def cross_sells(lines: DataFrame, products: DataFrame, shop: DataFrame, n: int = 5) -> DataFrame:
    """For each listed product the ``n`` others most often found in the same quotations.

    ``together`` counts quotations with both, ``share`` relates it to those with the
    product.  A SKU counts once per quotation; ties go to the smaller SKU.
    """
    listed = materialize(sku_map(products, shop).filter(F.col("id").isNotNull()).select(F.col("coditm").alias("sku"), "id"))
    held = materialize(lines.select("negr", strip_ws("coditm").alias("sku")).join(listed, "sku", "left_semi").distinct())
    other = held.withColumnRenamed("sku", "other_sku")
    pairs = materialize(held.join(other, "negr").filter(F.col("sku") < F.col("other_sku")).groupBy("sku", "other_sku").agg(
        F.count("*").alias("together")))
    both = pairs.unionByName(pairs.select(F.col("other_sku").alias("sku"), F.col("sku").alias("other_sku"), "together"))
    rank = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("together"), "other_sku"))
    best = both.withColumn("rank", rank).filter(F.col("rank") <= n)
    uses = held.groupBy("sku").agg(F.count("*").alias("uses"))
    ids = lambda sku, name: listed.select(F.col("sku").alias(sku), F.col("id").alias(name))
    return best.join(uses, "sku").join(ids("sku", "shop_id"), "sku").join(ids("other_sku", "other_id"), "other_sku").select(
        "sku", "rank", "shop_id", "other_sku", "other_id", "together", (F.col("together") / F.col("uses")).alias("share"))


def _cap(n: int) -> int:
    if n < 1:
        raise ValueError("n must be positive")
    return min(n, MAX_ROWS)


def top_products(products: DataFrame, n: int = 250) -> DataFrame:
    """The current products with the highest SKUs, highest first."""
    cur = current_rows(products).withColumn("sku", strip_ws("coditm"))
    num = F.col("sku").try_cast("decimal(38,0)")
    return (cur.orderBy(num.desc_nulls_last(), F.col("sku").desc()).limit(n)
            .select(F.col("sku").alias("coditm"), "codlin", "codean", "unidad", "desitm"))


def recent_sales(sales: DataFrame, store: str = "01", since: datetime = datetime(2023, 11, 30, 8, 0, 0),
                 n: int = 50) -> DataFrame:
    """Newest counter sales of one store strictly after ``since``."""
    return (sales.filter((F.col("codtda") == store) & (F.col("fechapro") > F.lit(since).cast("timestamp_ntz")))
            .orderBy(F.col("fechapro").desc(), F.col("negr").desc()).limit(_cap(n)))


def recent_proformas(proformas: DataFrame, store: str = "01", n: int = 50) -> DataFrame:
    """Newest quotations of one store."""
    return (proformas.filter(F.col("codtda") == store)
            .orderBy(F.col("fechapro").desc(), F.col("negr").desc()).limit(_cap(n)))


def recent_rates(rates: DataFrame, n: int = 50) -> DataFrame:
    """Newest exchange rates; a date entered twice shows both rows, higher official rate first."""
    return rates.orderBy(F.col("fecha").desc(), F.col("oficial").desc_nulls_last(),
                         F.col("paralelo").desc_nulls_last()).limit(_cap(n))


def latest_official_rate(rates: DataFrame) -> DataFrame:
    """The rate applied to every order of an intake run: the newest date's row,
    the larger official rate when the date repeats.  An empty table gives no row."""
    best = rates.agg(F.max(F.struct("fecha", "oficial")).alias("r"))
    return best.select("r.fecha", "r.oficial").filter(F.col("fecha").isNotNull())


def in_stock(stock: DataFrame, store: str) -> DataFrame:
    """Current SKUs with positive stock in ``store``, ascending by numeric SKU.

    A SKU listed twice for the store appears twice.
    """
    if not store:
        raise ValueError("store is required")
    cur = current_rows(stock).filter((strip_ws("codtda") == F.lit(store)) & (F.col("stock") > 0))
    sku = strip_ws("coditm")
    return (cur.select(sku.alias("coditm"))
            .orderBy(F.col("coditm").try_cast("decimal(38,0)").asc_nulls_last(), F.col("coditm")))


def write_csv_export(rows: DataFrame, path: str) -> str:
    """Write a sorted listing as one headerless CSV file set under ``path``.

    The sort is range-partitioned, so each task writes one part file holding
    one range, and the part names carry the range's position: reading the
    parts in name order gives the whole listing in order.  No task handles
    more than its own range, however large the listing grows.
    """
    rows.write.mode("errorifexists").option("header", "false").csv(path)
    return path


def store_stock_summary(stock: DataFrame) -> DataFrame:
    """Per store, from the current stock snapshot: SKUs and units in stock, and
    the rows that need a look (negative or missing stock)."""
    cur = current_rows(stock).withColumn("store", strip_ws("codtda"))
    positive = F.col("stock") > 0
    return cur.groupBy("store").agg(
        F.count_distinct(F.when(positive, strip_ws("coditm"))).alias("skus_in_stock"),
        F.coalesce(F.sum(F.when(positive, F.col("stock"))), F.lit(0)).cast("decimal(25,4)").alias("units_in_stock"),
        F.count_if(F.col("stock") < 0).alias("negative_rows"),
        F.count_if(F.col("stock").isNull()).alias("null_rows"))


def quotation_gaps(ledger: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Quotation numbers whose ledger row, header and lines do not fit together.

    A quotation is written as a header, its lines and (for web orders) ledger
    rows; a failed or partial write or a partial purge leaves one without the
    others.  Issues, one row each: ``ledger_without_header``,
    ``lines_without_header``, ``header_without_lines`` and ``repeated_header``,
    with the number of rows each table holds for that quotation.  Ledger rows
    are the outbox's order rows (type 3); several per quotation are status
    changes, not an issue.

    The three number columns are unioned with a source tag and counted in one
    aggregation, so there is a single shuffle, partial counts are taken before
    it, and no outer join is needed.
    """
    numbers = (ledger.filter(F.col("tipo") == 3).select(F.col("id_proforma").alias("negr"), F.lit("ledger").alias("src"))
               .unionByName(headers.select("negr", F.lit("header").alias("src")))
               .unionByName(lines.select("negr", F.lit("line").alias("src"))))
    counts = (numbers.filter(F.col("negr").isNotNull()).groupBy("negr")
              .agg(F.count_if(F.col("src") == "ledger").alias("ledger_rows"),
                   F.count_if(F.col("src") == "header").alias("header_rows"),
                   F.count_if(F.col("src") == "line").alias("line_rows")))
    led, head, lin = F.col("ledger_rows"), F.col("header_rows"), F.col("line_rows")
    issues = F.array(
        F.when((led > 0) & (head == 0), F.lit("ledger_without_header")),
        F.when((lin > 0) & (head == 0), F.lit("lines_without_header")),
        F.when((head > 0) & (lin == 0), F.lit("header_without_lines")),
        F.when(head > 1, F.lit("repeated_header")))
    return (counts.select("negr", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"),
                          "ledger_rows", "header_rows", "line_rows"))
