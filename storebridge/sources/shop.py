"""Shop-side tables: landed REST pages and the operator listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storebridge import schemas

PAGE_SCHEMAS = {
    "products": schemas.SHOP_PRODUCTS,
    "categories": schemas.SHOP_CATEGORIES,
    "orders": schemas.SHOP_ORDERS,
    "customers": schemas.SHOP_CUSTOMERS,
    "webhooks": schemas.SHOP_WEBHOOKS,
}

# Columns the operator listing shows for each kind of shop page.
LISTING_COLUMNS = {
    "products": ["id", "name", "sku", "short_description", "price", "stock_quantity", "categories"],
    "categories": ["id", "name", "slug", "parent", "count"],
    "customers": ["id", "email", "first_name", "last_name", "username"],
    "webhooks": ["id", "name", "status", "topic", "delivery_url"],
}


def scan_shop(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read landed shop pages of one kind with its fixed schema.

    JSON-lines pages are read with the declared schema (never inferred);
    records that do not fit land in ``_corrupt_record`` instead of failing the
    job.  Parquet snapshots are read with the same schema.
    """
    if kind not in PAGE_SCHEMAS:
        raise ValueError(f"unknown shop page kind {kind!r}")
    schema = PAGE_SCHEMAS[kind]
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    with_corrupt = f"{schema}, _corrupt_record string"
    return (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def shop_listing(snapshot: DataFrame, kind: str = "products") -> DataFrame:
    """The fixed column set operators see for a kind of shop page."""
    if kind == "products":
        snapshot = snapshot.withColumn("price", F.col("regular_price"))
    return snapshot.select(*LISTING_COLUMNS[kind])


def merge_pages(pages: DataFrame) -> DataFrame:
    """The catalogue from listing pages read while products moved between them: each
    product once, as the highest ``page`` shows it.  Pages read twice, or in another
    order, change nothing."""
    fields = [c for c in pages.columns if c not in ("page", "id")]
    newest = F.max_by(F.struct("page", *fields), F.struct("page", F.xxhash64(*fields))).alias("p")
    return pages.groupBy("id").agg(newest).select("id", "p.*")


def missing_pages(pages: DataFrame, together: int = 100_000) -> DataFrame:
    """The pages to read again, as ranges ``first`` to ``last``: those between landed ones, and
    those before the first.

    Neighbours are found within runs of ``together`` page numbers, and between runs over
    the small table of these, so no task orders all pages.
    """
    landed = pages.select("page").distinct().withColumn("run", F.floor(F.col("page") / together))
    runs = landed.groupBy("run").agg(F.min("page").alias("low"), F.max("page").alias("high"))
    earlier = F.lag("high", 1, 0).over(Window.orderBy("run"))
    inside = landed.select("page", F.lag("page").over(Window.partitionBy("run").orderBy("page")).alias("before"))
    gaps = inside.unionByName(runs.select(F.col("low").alias("page"), earlier.alias("before")))
    return gaps.filter(F.col("page") > F.col("before") + 1).select(
        (F.col("before") + 1).cast("int").alias("first"), (F.col("page") - 1).cast("int").alias("last"))
