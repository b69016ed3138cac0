"""Order intake run: deliveries in, quotations, ledger rows and rejects out.

All outputs of one run land in a single parquet write of one nested row per
delivery (its outcome, and for a booked order its header, lines and ledger
row).  Spark's commit protocol publishes that write as a whole, so headers,
lines and ledger rows appear together or not at all; the table views below
are projections of it.  Deliveries already recorded in the store are skipped
and orders booked there count as synced, so a rerun writes nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.session import path_exists
from storebridge.config import SyncConfig
from storebridge.functions.numbering import number_rows_any_order
from storebridge.operators import orders as O
from storebridge.plans import capture, versions

PURGE_ORDERS_SQL = """
WITH led AS (SELECT DISTINCT id_venta, id_proforma AS negr FROM sync_outbox WHERE tipo = 3
             AND id_venta IN (SELECT id_venta FROM sync_outbox WHERE tipo = 3 AND ecommerce_status = 5))
SELECT led.id_venta, led.negr,
       (SELECT count(*) FROM erp_proforma_lines l WHERE l.negr = led.negr) AS lines_removed,
       EXISTS (SELECT 1 FROM erp_proformas p WHERE p.negr = led.negr) AS header_removed
FROM led
"""

OUTCOME_COLUMNS = ["delivery_id", "order_id", "outcome", "negr", "reason"]


@dataclass
class IntakeResult:
    outcomes: DataFrame   # one row per delivery: delivery_id, order_id, outcome, negr, reason
    headers: DataFrame    # order_id + the 18 header columns
    lines: DataFrame      # order_id, line_no + the 10 line columns
    ledger: DataFrame     # id_venta, id_proforma, tipo, ecommerce_status


def ingest(deliveries: DataFrame, outbox: DataFrame, prices: DataFrame, rates: DataFrame,
           proformas: DataFrame, cfg: SyncConfig, store: DataFrame | None = None) -> IntakeResult:
    """Plan one intake run.  ``store`` holds earlier runs' rows (see ``write_batch``)."""
    classified = O.prepare_deliveries(deliveries, cfg.secret)
    # History tables (ledger, store) grow without bound while a run is small:
    # reduce them to the run's own keys with semi joins before any anti join,
    # so only the run's keys are shuffled or broadcast.
    run_orders = classified.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    ledger = O.ledger_ids(outbox).join(run_orders, "order_id", "left_semi")
    last_id: Column = O.last_proforma_id(proformas)
    if store is not None:
        seen_deliveries = store.select("delivery_id").join(classified.select("delivery_id"), "delivery_id",
                                                           "left_semi")
        classified = classified.join(seen_deliveries, "delivery_id", "left_anti")
        seen = (store.filter(F.col("accepted") & F.col("order_id").isNotNull()).select("order_id")
                .join(run_orders, "order_id", "left_semi"))
        ledger = ledger.unionByName(seen).distinct()
        last_id = F.greatest(last_id, store.select(F.coalesce(F.max("negr"), F.lit(0))).scalar())
    return book(classified, ledger, last_id, prices, rates, cfg)


def book(classified: DataFrame, ledger: DataFrame, last_id: Column | int, prices: DataFrame, rates: DataFrame,
         cfg: SyncConfig) -> IntakeResult:
    """Plan a run over prepared deliveries that no earlier run has seen.  ``ledger`` names
    those of their orders that are known already, ``last_id`` the last quotation number."""
    parsed = O.parse_orders(classified)
    has_rate = rates.select(F.count(F.lit(1)) > 0).scalar()
    cands = (O.intake_candidates(parsed, ledger)
             .withColumn("reject_reason", F.when(~has_rate, F.lit("no exchange rate")).otherwise(F.col("reject_reason")))
             .withColumn("bookable", F.col("bookable") & has_rate))
    ids = O.assign_proforma_ids(cands, last_id)
    numbered = cands.join(ids, "order_id")
    headers = O.proforma_headers(numbered, rates, cfg)
    lines = O.proforma_lines(numbered, prices, cfg)
    ledger_rows = O.ledger_rows(numbered)

    per = classified.select("delivery_id", "verdict", "reason", "order_id",
                            F.coalesce(F.col("is_obj"), F.lit(False)).alias("is_obj"))
    firsts = cands.select(F.col("delivery_id").alias("first_id"), "order_id", "bookable", "reject_reason")
    known = ledger.select("order_id", F.lit(True).alias("in_ledger"))
    j = (per.join(known, "order_id", "left").join(firsts, "order_id", "left")
         .join(ids, "order_id", "left"))
    accepted = F.col("verdict") == "accepted"
    is_first = F.col("delivery_id") == F.col("first_id")
    outcome = (F.when(~accepted, F.col("verdict"))
               .when(~F.col("is_obj") | F.col("order_id").isNull(), "rejected")
               .when(F.col("in_ledger").isNotNull() | ~F.coalesce(is_first, F.lit(False)), "duplicate")
               .when(~F.col("bookable"), "rejected")
               .otherwise("new"))
    reason = (F.when(~accepted, F.col("reason"))
              .when(~F.col("is_obj"), "body is not a JSON object")
              .when(F.col("order_id").isNull(), "order id missing")
              .when(F.col("in_ledger").isNotNull() | ~F.coalesce(is_first, F.lit(False)), F.lit(None))
              .when(~F.col("bookable"), F.col("reject_reason")))
    outcomes = j.select("delivery_id", "order_id", outcome.alias("outcome"),
                        F.when(outcome == "new", F.col("negr")).alias("negr"),
                        F.when(outcome == "rejected", reason).alias("reason"),
                        (accepted & F.col("is_obj") & F.col("order_id").isNotNull()).alias("accepted"))
    return IntakeResult(outcomes, headers, lines, ledger_rows)


def nested_batch(result: IntakeResult, run_time) -> DataFrame:
    """One row per delivery holding everything the run writes for it."""
    h = result.headers.select("order_id", F.struct(*O.HEADER_COLUMNS).alias("header"))
    ln = (result.lines.groupBy("order_id")
          .agg(F.array_sort(F.collect_list(F.struct("line_no", *O.LINE_COLUMNS))).alias("lines")))
    lg = result.ledger.select(F.col("id_venta").alias("order_id"),
                              F.struct("id_venta", "id_proforma", "tipo", "ecommerce_status",
                                       F.lit(run_time).cast("timestamp_ntz").alias("fecha_transaccion"),
                                       F.lit(None).cast("timestamp_ntz").alias("fecha_actualizacion_stock"))
                              .alias("ledger"))
    booked = h.join(ln, "order_id", "left").join(lg, "order_id")
    new = result.outcomes.filter(F.col("outcome") == "new")
    other = result.outcomes.filter(F.col("outcome") != "new")
    empty = [F.lit(None).cast(t).alias(n) for n, t in booked.select("header", "lines", "ledger").dtypes]
    return new.join(booked, "order_id").unionByName(other.select("*", *empty))


def write_batch(batch: DataFrame, store_path: str, batch_id: int) -> None:
    """Land one run's rows as the ``batch_id`` partition of the store in one write.

    Rewriting the same batch id replaces it, so a retried micro-batch never
    lands twice.
    """
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store_path))


def read_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """Committed rows of earlier runs, or None for a new store."""
    if not path_exists(spark, store_path):
        return None
    try:
        return spark.read.parquet(store_path)
    except Exception as err:  # a store that no run has filled yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def headers_view(store: DataFrame) -> DataFrame:
    return store.filter(F.col("outcome") == "new").select("order_id", "header.*")


def lines_view(store: DataFrame) -> DataFrame:
    return store.filter(F.col("outcome") == "new").select("order_id", F.explode("lines").alias("l")).select(
        "order_id", "l.*")


def ledger_view(store: DataFrame) -> DataFrame:
    return store.filter(F.col("outcome") == "new").select("ledger.*")


def rejects_view(store: DataFrame) -> DataFrame:
    return store.filter(F.col("outcome") == "rejected").select("delivery_id", "order_id", "reason", "batch_id")


def outcomes_view(store: DataFrame) -> DataFrame:
    return store.select(*OUTCOME_COLUMNS)


def run_intake(spark: SparkSession, deliveries: DataFrame, tables, store_path: str, cfg: SyncConfig,
               batch_id: int, run_time) -> DataFrame:
    """Plan a run against the store, land it in one write, return the new outcomes."""
    store = read_store(spark, store_path)
    if store is not None:
        store = store.filter(F.col("batch_id") != batch_id)
    result = ingest(deliveries, tables.sync_outbox, tables.erp_prices, tables.exchange_rates,
                    tables.erp_proformas, cfg, store)
    write_batch(nested_batch(result, run_time), store_path, batch_id)
    return outcomes_view(spark.read.parquet(store_path).filter(F.col("batch_id") == batch_id))


def purge_orders(ids: DataFrame, outbox: DataFrame, proformas: DataFrame, lines: DataFrame) -> dict:
    """Undo synced web orders: their ledger rows, quotation headers and lines.

    ``ids`` has column ``id_venta``.  Returns the report (one row per undone
    (order, quotation)) and the three tables without the removed rows; write
    them together (``write_purge``).
    """
    led = (outbox.filter(F.col("tipo") == 3).join(ids.select("id_venta").distinct(), "id_venta", "left_semi")
           .select("id_venta", F.col("id_proforma").alias("negr")).distinct())
    n_lines = lines.groupBy("negr").agg(F.count(F.lit(1)).alias("lines_removed"))
    has_header = proformas.select("negr").distinct().withColumn("header_removed", F.lit(True))
    report = (led.join(n_lines, "negr", "left").join(has_header, "negr", "left")
              .select("id_venta", "negr", F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
                      F.coalesce("header_removed", F.lit(False)).alias("header_removed")))
    negrs = led.select("negr").distinct()
    return {
        "report": report,
        "outbox": _drop_ledger(outbox, led),
        "proformas": proformas.join(negrs, "negr", "left_anti"),
        "lines": lines.join(negrs, "negr", "left_anti"),
    }


def _drop_ledger(outbox: DataFrame, led: DataFrame) -> DataFrame:
    gone = led.select(F.col("id_venta").alias("_v")).distinct()
    keep_other = outbox.filter(F.col("tipo") != 3)
    web = outbox.filter(F.col("tipo") == 3)
    return keep_other.unionByName(web.join(gone, web["id_venta"] == gone["_v"], "left_anti"))


def committed_orders(store: DataFrame) -> DataFrame:
    """Each booked order as read back from the store: its quotation number,
    total, number of lines and ledger status code."""
    return store.filter(F.col("outcome") == "new").select(
        "order_id", F.col("header.negr").alias("negr"), F.col("header.pventa").alias("pventa"),
        F.size("lines").alias("n_lines"), F.col("ledger.ecommerce_status").alias("ecommerce_status"))


def write_purge(result: dict, base_path: str) -> str:
    """Write the three reduced tables of a purge together; returns their folder."""
    return versions.land({name: result[name] for name in ("outbox", "proformas", "lines")}, base_path)


def intake_summary(result: IntakeResult, deliveries: DataFrame) -> DataFrame:
    """Per day of arrival: deliveries by outcome and the gross total booked."""
    day = deliveries.select("delivery_id", F.to_date("received_at").alias("day")).distinct()
    booked = result.headers.select("order_id", "pventa")
    j = (result.outcomes.join(day, "delivery_id")
         .join(booked, (result.outcomes["outcome"] == "new") & (result.outcomes["order_id"] == booked["order_id"]),
               "left"))
    def count(o):
        return F.count_if(F.col("outcome") == o).alias(o)

    return j.groupBy("day").agg(F.count(F.lit(1)).alias("deliveries"), count("new"), count("duplicate"),
                                count("rejected"), count("ping"),
                                F.coalesce(F.sum("pventa"), F.lit(0)).cast("decimal(20,2)").alias("booked_total"))


def append_ledger_to_outbox(store: DataFrame, outbox: DataFrame, outbox_path: str) -> DataFrame:
    """``append_ledger`` for the ledger rows that intake committed to its store
    together with headers and lines."""
    return append_ledger(ledger_view(store), outbox, outbox_path)


def append_ledger(ledger: DataFrame, outbox: DataFrame, outbox_path: str) -> DataFrame:
    """Append ledger rows (web sale, tipo 3) at ``outbox_path``, with ids after
    every id known there and in ``outbox``.

    Orders that either already holds are skipped, so running it again appends
    nothing.  Returns the appended rows.
    """
    spark = ledger.sparkSession
    ids = capture.known_ids(spark, outbox, outbox_path)
    booked = outbox.filter(F.col("tipo") == 3).select("id_venta")
    if path_exists(spark, f"{outbox_path}/_SUCCESS"):
        earlier = capture.appended_events(spark, outbox_path).filter(F.col("tipo") == 3)
        booked = booked.unionByName(earlier.select("id_venta"))
    todo = ledger.join(booked.distinct(), "id_venta", "left_anti")
    rows = number_rows_any_order(todo, capture.last_id(spark, ids) + 1, "id")
    capture.append_events(rows, outbox_path)
    return rows
