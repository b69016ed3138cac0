"""Full catalogue sync: every ERP product to the shop, in request batches, resumable.

The catalogue is one join plan (``full_catalog``).  SKUs are numbered in
ascending numeric order with the distributed numbering, cut into pages of
``size`` and each page becomes one request document holding its creates and
updates; a page is bounded by ``size`` (at most 100), so collecting one is
safe.  A run lands its documents in steps; each step's single write holds the
documents and so also records which SKUs were sent.  The SKUs in committed
documents are the progress table, so a restarted run sends only the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.session import path_exists
from storebridge.functions.numbering import number_rows
from storebridge.functions.text import strip_ws
from storebridge.plans.requests import FIELDS, whole_products


def paged(catalog: DataFrame, size: int = 50, first_request: int | object = 1) -> DataFrame:
    """Catalogue rows with ``pos`` (ascending numeric SKU order) and ``request_no``."""
    if not 10 <= size <= 100:
        raise ValueError("request size must be between 10 and 100")
    keyed = catalog.withColumn("_num", F.col("sku").try_cast("decimal(38,0)"))
    numbered = number_rows(keyed, ["_num", "sku"], 1, "pos").drop("_num")
    first = first_request if hasattr(first_request, "_jc") else F.lit(first_request)
    return numbered.withColumn("request_no", (F.ceil(F.col("pos") / F.lit(size)) + first - 1).cast("int"))


def batch_requests(catalog: DataFrame, size: int = 50) -> DataFrame:
    """SKU, request number and action of every catalogue row."""
    return paged(catalog, size).select("sku", "request_no", "action")


def request_documents(pages: DataFrame, blank_texts: bool = False) -> DataFrame:
    """One request per page in the shop's own form, with the SKUs it sends:
    ``create`` and ``update`` list whole products in SKU order, updates with the
    shop's ``id``.  ``blank_texts`` also empties the products' long description
    and tags in the shop.
    """
    blank = [F.lit("").alias("description"), F.array().cast("array<struct<id:bigint>>").alias("tags")]
    rows = whole_products(pages, "pos", "request_no").withColumnRenamed("shop_id", "id").select(
        "pos", "request_no", "action", "id", "sku", *FIELDS, *(blank if blank_texts else []))
    sent = rows.columns[4:]

    def listed(action: str, fields: list[str]):
        items = F.array_sort(F.collect_list(F.when(F.col("action") == action, F.struct("pos", *fields))))
        return F.transform(items, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(action)

    return rows.groupBy("request_no").agg(F.collect_list("sku").alias("skus"), listed("create", sent),
                                          listed("update", ["id", *sent]))


def write_documents(docs: DataFrame, path: str) -> None:
    """Append request documents (one JSON line each) under ``path``.  Null fields
    are written, since they clear the shop's value."""
    docs.write.mode("append").option("ignoreNullFields", "false").json(path)


def sent_skus(spark: SparkSession, state: str) -> DataFrame | None:
    """The progress table: SKUs in committed request documents, with their request number."""
    if not path_exists(spark, f"{state}/requests"):
        return None
    docs = spark.read.schema("request_no int, skus array<string>").json(f"{state}/requests")
    return docs.select(F.explode("skus").alias("sku"), "request_no")


def progress_table(catalog: DataFrame, sent: DataFrame | None) -> DataFrame:
    """Every catalogue SKU with ``done`` = already sent in a committed document."""
    skus = catalog.select("sku")
    if sent is None:
        return skus.withColumn("done", F.lit(False))
    return (skus.join(sent.select("sku").distinct().withColumn("done", F.lit(True)), "sku", "left")
            .select("sku", F.coalesce("done", F.lit(False)).alias("done")))


def sync_progress(progress: DataFrame) -> DataFrame:
    """Done, total and percent of a full sync; percent is rounded half-up to two
    places in whole numbers, and null when there is nothing to send."""
    counts = progress.agg(F.count_if("done").alias("done"), F.count(F.lit(1)).alias("total"))
    hundredths = F.expr("(20000 * done + total) div (2 * nullif(total, 0))")
    return counts.select("done", "total", (hundredths.cast("decimal(5,0)") / 100).cast("decimal(5,2)").alias("percent"))


def echoed_skus(replies: DataFrame, sync: str = "full") -> DataFrame:
    """SKUs that the shop's replies to one kind of sync list as created or updated."""
    none = F.array().cast("array<struct<id:bigint,sku:string>>")
    items = F.concat(F.coalesce("created", none), F.coalesce("updated", none))
    listed = replies.filter(F.col("sync") == sync).select(F.explode(items).alias("item"))
    return listed.select(strip_ws(F.col("item.sku")).alias("sku")).filter(F.col("sku").isNotNull()).distinct()


def pending_skus(progress: DataFrame, replies: DataFrame) -> DataFrame:
    """Progress after a reply: SKUs the shop echoed back become done, others keep their state."""
    echoed = replies.select(F.col("sku").alias("_s")).filter(F.col("_s").isNotNull()).distinct()
    j = progress.join(echoed, progress["sku"] == echoed["_s"], "left")
    return j.select("sku", (F.col("done") | F.col("_s").isNotNull()).alias("done"))


def run_full_sync(spark: SparkSession, catalog: DataFrame, state: str, size: int = 50,
                  requests_per_step: int = 1000, max_steps: int | None = None) -> int:
    """Send the pending part of the catalogue; returns the number of steps written.

    Each step writes up to ``requests_per_step`` documents in one commit.
    ``max_steps`` stops early (a time budget); calling again resumes with the
    SKUs not yet in a committed document, numbering new requests after the
    highest request number so far.
    """
    sent = sent_skus(spark, state)
    pending = catalog if sent is None else catalog.join(sent.select("sku"), "sku", "left_anti")
    start = 1 if sent is None else sent.select(F.coalesce(F.max("request_no"), F.lit(0)) + 1).scalar()
    pages = paged(pending, size, start)
    bounds = pages.agg(F.min("request_no").alias("lo"), F.max("request_no").alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    # The pages are written once, in a folder per step, so a step reads only its own.
    steps = (bounds["hi"] - bounds["lo"]) // requests_per_step + 1
    folder = f"{state}/pages-{uuid.uuid4().hex[:12]}"
    step = F.floor((F.col("request_no") - bounds["lo"]) / requests_per_step).cast("int")
    pages.withColumn("step", step).write.partitionBy("step").parquet(folder)
    steps = steps if max_steps is None else min(steps, max_steps)
    for n in range(steps):
        write_documents(request_documents(spark.read.parquet(f"{folder}/step={n}")), f"{state}/requests")
    return steps


def sent_catalog(spark: SparkSession, catalog: DataFrame, state: str) -> DataFrame:
    """What the shop received: each sent SKU's catalogue row with its request number."""
    sent = sent_skus(spark, state)
    if sent is None:
        return catalog.limit(0).withColumn("request_no", F.lit(None).cast("int"))
    return catalog.join(sent, "sku")


def new_state_dir(base: str) -> str:
    return f"{base.rstrip('/')}/full-sync-{uuid.uuid4().hex[:12]}"
