"""Reading the ERP and shop tables, and picking snapshots out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed parquet table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).erp_products``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def latest_date(df: DataFrame, column: str = "snapshot_date") -> Column:
    """Scalar subquery: the newest snapshot date of a table."""
    return df.select(F.max(column)).scalar()


def prior_date(df: DataFrame, column: str = "snapshot_date") -> Column:
    """Scalar subquery: the snapshot date just before the newest one."""
    return df.filter(F.col(column) < latest_date(df, column)).select(F.max(column)).scalar()


def current_rows(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Rows of the latest snapshot.  The date is a scalar subquery, so the
    plan stays lazy and the filter reaches the scan at run time."""
    return df.filter(F.col(column) == latest_date(df, column))


def previous_rows(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Rows of the snapshot before the latest one."""
    return df.filter(F.col(column) == prior_date(df, column))
