"""ERP-side scans restricted to what a sync needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.functions.text import sku_key, strip_ws
from storebridge.sources.tables import current_rows


def scan_erp(stock: DataFrame, shop: DataFrame, store: str = "01") -> DataFrame:
    """One store's current stock for the SKUs the shop lists, padded text trimmed.

    The SKU set is applied as a semi join, never collected to the driver.
    """
    skus = shop.select(sku_key("sku").alias("sku")).filter(F.col("sku").isNotNull())
    cur = (current_rows(stock).filter(strip_ws("codtda") == F.lit(store))
           .select(strip_ws("codtda").alias("codtda"), strip_ws("coditm").alias("coditm"), "stock"))
    return cur.join(skus, cur["coditm"] == skus["sku"], "left_semi")
