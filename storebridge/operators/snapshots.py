"""One row per key out of raw ERP snapshots.

ERP keys are padded fixed-width text, so several raw rows can name the same
trimmed key.  Every helper here settles that with an aggregation (smallest
raw row wins), which also hash-partitions the result on the key: the joins
that follow on the same key need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.functions.text import strip_ws
from storebridge.sources.tables import current_rows

PRODUCT_FIELDS = ["coditm", "desitm", "unidad", "codean", "codmar", "codlin", "stockmin",
                  "activo", "costoact", "ubicacion"]
CATEGORY_FIELDS = ["descat", "activo", "woocommerce_id"]


def one_per_key(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Keep the smallest row (by ``fields`` in order) for each key."""
    return (df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{f}").alias(f) for f in fields]))


def products_by_sku(products: DataFrame, by: list[str] = []) -> DataFrame:
    """``sku`` (coditm trimmed of white space) plus the product fields, one row per SKU
    (and per value of the columns ``by``)."""
    return one_per_key(products.withColumn("sku", strip_ws("coditm")), [*by, "sku"], PRODUCT_FIELDS)


def current_products(products: DataFrame) -> DataFrame:
    return products_by_sku(current_rows(products))


def categories_by_code(categories: DataFrame, by: list[str] = []) -> DataFrame:
    return one_per_key(categories, [*by, "codcat"], CATEGORY_FIELDS)


def current_categories(categories: DataFrame) -> DataFrame:
    return categories_by_code(current_rows(categories))


def lines_by_code(lines: DataFrame) -> DataFrame:
    """Product lines keyed by codlin without trailing blanks (the ERP ignores them)."""
    return one_per_key(lines.withColumn("line_key", F.rtrim("codlin")), ["line_key"], ["codcat"])


def stock_in_store(stock: DataFrame, store: str) -> DataFrame:
    """Current stock of one store per SKU (largest value when a key repeats)."""
    cur = current_rows(stock).filter(strip_ws("codtda") == F.lit(store))
    return cur.groupBy(strip_ws("coditm").alias("sku")).agg(F.max("stock").alias("stock"))
