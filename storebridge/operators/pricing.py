"""Best price and unit per SKU.

Three parts of the sync choose a SKU's price with three different preference
orders; they must stay separate, since they pick different units for a good
share of SKUs.  Each is one aggregation per SKU taking the minimum of
(rank, unit, price-is-null, price): partial aggregation runs before the
shuffle, so a SKU with very many price rows cannot overload one task, and ties
break the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storebridge.functions.text import strip_ws
from storebridge.operators.snapshots import current_products
from storebridge.sources.tables import current_rows

# DuckDB statement over the raw tables, the same choice as best_price_capture.
BEST_PRICE_CAPTURE_SQL = """
WITH p AS (SELECT * FROM erp_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     pr AS (SELECT * FROM erp_prices WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_prices)),
     prod AS (SELECT trim(coditm) AS sku, min(trim(unidad)) AS base FROM p GROUP BY 1),
     c AS (SELECT trim(pr.coditm) AS sku, trim(pr.unidadvta) AS unit, pr.pventa,
                  CASE WHEN pr.tipounidad = 1 AND trim(pr.unidadvta) = prod.base THEN 0
                       WHEN pr.tipounidad = 1 THEN 1
                       WHEN pr.tipounidad = 2 AND trim(pr.unidadvta) = prod.base THEN 2
                       ELSE 3 END AS rnk
           FROM pr JOIN prod ON trim(pr.coditm) = prod.sku)
SELECT sku AS coditm, pventa AS precio, unit AS unidad FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY rnk, unit, pventa NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""

BEST_PRICE_BACKFILL_SQL = BEST_PRICE_CAPTURE_SQL.replace(
    "WHEN pr.tipounidad = 2 AND trim(pr.unidadvta) = prod.base THEN 2",
    "WHEN trim(pr.unidadvta) = prod.base THEN 2")

BEST_PRICE_FULL_SQL = """
WITH p AS (SELECT * FROM erp_products WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_products)),
     pr AS (SELECT * FROM erp_prices WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_prices)),
     prod AS (SELECT trim(coditm) AS sku, min(trim(unidad)) AS base, min(costoact) AS cost FROM p GROUP BY 1),
     c AS (SELECT trim(pr.coditm) AS sku, trim(pr.unidadvta) AS unit, pr.pventa, prod.cost,
                  CASE WHEN pr.tipounidad = 1 THEN 0 WHEN trim(pr.unidadvta) = prod.base THEN 1 ELSE 2 END AS rnk
           FROM pr JOIN prod ON trim(pr.coditm) = prod.sku)
SELECT sku AS coditm, coalesce(pventa, cost) AS precio FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY rnk, unit, pventa NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""

SELLING_UNIT_SQL = """
WITH pr AS (SELECT * FROM erp_prices WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_prices)
            AND unidadvta IS NOT NULL)
SELECT trim(coditm) AS coditm,
       coalesce(min(trim(unidadvta)) FILTER (WHERE tipounidad = 1), min(trim(unidadvta))) AS unidad
FROM pr GROUP BY 1
"""


def _priced(prices: DataFrame, products: DataFrame, by: list[str] = []) -> DataFrame:
    """Price rows of known SKUs with the product's base unit and cost; ``products``
    has one row per SKU."""
    cur = prices.select(*by, strip_ws("coditm").alias("sku"), strip_ws("unidadvta").alias("unit"),
                        "tipounidad", "pventa")
    return cur.join(products.select(*by, "sku", strip_ws("unidad").alias("base"), "costoact"), [*by, "sku"])


def _candidates(prices: DataFrame, products: DataFrame) -> DataFrame:
    """``_priced`` over the current snapshots."""
    return _priced(current_rows(prices), current_products(products))


def _best(cands: DataFrame, rank: Column, extra: list[str] = (), by: list[str] = []) -> DataFrame:
    best = F.min(F.struct(rank.alias("rank"), F.col("unit"), F.col("pventa").isNull().alias("no_price"),
                          F.col("pventa"), *[F.col(c) for c in extra])).alias("b")
    return cands.groupBy(*by, "sku").agg(best)


def best_price_capture(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price and unit change capture records: class 1 in the base unit, then
    class 1, then class 2 in the base unit, then anything else."""
    return captured_prices(current_rows(prices), current_products(products)).withColumnRenamed("sku", "coditm")


def captured_prices(prices: DataFrame, products: DataFrame, by: list[str] = []) -> DataFrame:
    """The choice of ``best_price_capture`` among any price rows, one per SKU and value
    of ``by``; ``products`` has one row for each of these."""
    is_base = F.col("unit") == F.col("base")
    rank = (F.when((F.col("tipounidad") == 1) & is_base, 0).when(F.col("tipounidad") == 1, 1)
            .when((F.col("tipounidad") == 2) & is_base, 2).otherwise(3))
    return _best(_priced(prices, products, by), rank, by=by).select(
        *by, "sku", F.col("b.pventa").alias("precio"), F.col("b.unit").alias("unidad"))


def best_price_backfill(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price the incremental sync fills into creates: class 1 in the base unit,
    then class 1, then the base unit, then anything else."""
    is_base = F.col("unit") == F.col("base")
    rank = (F.when((F.col("tipounidad") == 1) & is_base, 0).when(F.col("tipounidad") == 1, 1)
            .when(is_base, 2).otherwise(3))
    return _best(_candidates(prices, products), rank).select(
        F.col("sku").alias("coditm"), F.col("b.pventa").alias("precio"), F.col("b.unit").alias("unidad"))


def best_price_full(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price the full catalogue sync sends: class 1, then the base unit, then
    anything else; a null price falls back to the product's cost."""
    rank = F.when(F.col("tipounidad") == 1, 0).when(F.col("unit") == F.col("base"), 1).otherwise(2)
    return _best(_candidates(prices, products), rank, extra=["costoact"]).select(
        F.col("sku").alias("coditm"),
        F.coalesce(F.col("b.pventa"), F.col("b.costoact")).cast("decimal(18,2)").alias("precio"))


def selling_unit(prices: DataFrame, only_skus: DataFrame | None = None) -> DataFrame:
    """Unit that order lines of each SKU are booked in: a class 1 unit if the
    SKU has one, else any unit; the smallest when several qualify.

    ``only_skus`` (column ``sku``) limits the work to the SKUs a run needs.
    """
    cur = (current_rows(prices).filter(F.col("unidadvta").isNotNull())
           .select(strip_ws("coditm").alias("sku"), strip_ws("unidadvta").alias("unit"),
                   F.when(F.col("tipounidad") == 1, 0).otherwise(1).alias("pref")))
    if only_skus is not None:
        cur = cur.join(only_skus.select("sku").distinct(), "sku", "left_semi")
    return (cur.groupBy("sku").agg(F.min(F.struct("pref", "unit")).alias("b"))
            .select(F.col("sku").alias("coditm"), F.col("b.unit").alias("unidad")))


PRICE_CHOICE_DISAGREEMENTS_SQL = """
WITH c AS ({capture}), b AS ({backfill}), f AS ({full})
SELECT c.coditm, c.unidad AS capture_unit, c.precio AS capture_price, b.unidad AS backfill_unit,
       b.precio AS backfill_price, f.precio AS full_price
FROM c JOIN b ON b.coditm = c.coditm JOIN f ON f.coditm = c.coditm
WHERE c.unidad IS DISTINCT FROM b.unidad OR c.precio IS DISTINCT FROM b.precio
   OR b.precio IS DISTINCT FROM f.precio OR c.precio IS DISTINCT FROM f.precio
""".replace("{capture}", BEST_PRICE_CAPTURE_SQL).replace("{backfill}", BEST_PRICE_BACKFILL_SQL).replace(
    "{full}", BEST_PRICE_FULL_SQL)


def price_choice_disagreements(prices: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs whose price differs between change capture, incremental backfill
    and the full sync, with each choice: the shop can show different prices
    for one SKU depending on which path last wrote it."""
    c = best_price_capture(prices, products).select(
        "coditm", F.col("unidad").alias("capture_unit"), F.col("precio").alias("capture_price"))
    b = best_price_backfill(prices, products).select(
        "coditm", F.col("unidad").alias("backfill_unit"), F.col("precio").alias("backfill_price"))
    f = best_price_full(prices, products).select("coditm", F.col("precio").alias("full_price"))
    j = c.join(b, "coditm").join(f, "coditm")

    def differs(x: str, y: str):
        return ~F.col(x).eqNullSafe(F.col(y))
    return j.filter(differs("capture_unit", "backfill_unit") | differs("capture_price", "backfill_price")
                    | differs("backfill_price", "full_price") | differs("capture_price", "full_price"))
