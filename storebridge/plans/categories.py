"""Publishing changed categories until the shop has nothing more to take.

Writing a shop id back to a category is itself a change, which has to be sent again.
The rounds therefore go on, each with the categories that the last one changed, and
end when no reply is left for any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.functions import json as J
from storebridge.functions.json import to_json_keep_nulls
from storebridge.functions.numbering import number_rows_any_order
from storebridge.functions.text import strip_ws
from storebridge.operators import capture as C
from storebridge.operators import outbox as OB
from storebridge.operators.snapshots import current_categories
from storebridge.session import materialize

STATE = ["codcat", "woocommerce_id", "replies_used", "pending", "name", "descat", "settled", "used"]


@dataclass
class Settled:
    categories: DataFrame  # codcat, woocommerce_id, replies_used, pending, and whether an event was settled
    events: DataFrame      # category events still pending, as outbox rows
    rounds: int            # rounds in which something was sent


def _events(categories: DataFrame, outbox: DataFrame) -> DataFrame:
    """Pending category events with their category and place in time: captured changes
    come after all that the outbox holds."""
    code = F.when(strip_ws("codigo_item").rlike("^[0-9]+$"), strip_ws("codigo_item").try_cast("int"))
    written = OB.pending(outbox).filter(F.col("tipo") == OB.CATEGORY_TYPE)
    names = OB.decode_payloads(written).select("id", "descripcion")
    columns = ["tipo", "crud", "codigo_item", "infojson"]
    old = written.join(names, "id").select("id", F.lit(False).alias("captured"), code.alias("codcat"), F.col("descripcion").alias("name"),
                                           *columns, "fecha_transaccion")
    raised = C.category_changes(categories).select(
        F.lit(True).alias("captured"), F.col("codigo_item").cast("int").alias("codcat"), J.clean_text(F.col("descripcion")).alias("name"),
        "tipo", "crud", "codigo_item", to_json_keep_nulls(F.struct("descripcion", "woocommerce_id", "activo")).alias("infojson"))
    return materialize(old.unionByName(raised, allowMissingColumns=True))


def settle_categories(categories: DataFrame, outbox: DataFrame, replies: DataFrame) -> Settled:
    """Send every category with a pending event, write the shop's ids back and repeat.

    A category is sent under the name in its newest event, and not at all without one.
    Its sendings are answered by its replies in order of time.  An error leaves it pending for
    the next round; any other reply settles its events and gives it the reply's id.  If
    that changes its id, an event with its current name is pending again.
    """
    events = _events(categories, outbox)
    newest = events.groupBy("codcat").agg(F.max_by(F.struct("name"), F.struct("captured", "id")).alias("e"))
    clean = J.clean_text(F.col("descat"))
    state = current_categories(categories).join(newest, "codcat", "left").select(
        "codcat", "woocommerce_id", F.lit(0).alias("replies_used"), F.col("e").isNotNull().alias("pending"),
        F.col("e.name").alias("name"), clean.alias("descat"), F.lit(False).alias("settled"),
        F.lit(None).cast("struct<at:timestamp_ntz,reply_id:bigint>").alias("used"))
    answers = replies.select(F.col("cod_cat_local").alias("codcat"), F.struct(F.col("replied_at").alias("at"), "reply_id").alias("place"),
                             "status", F.col("id").alias("given"))
    todo, done, rounds = materialize(state), [], 0
    while True:
        sendable = F.col("pending") & F.col("name").isNotNull()
        done.append(todo.filter(~sendable))
        sent = todo.filter(sendable)
        unused = answers.join(sent.select("codcat", "used"), "codcat").filter(F.col("used").isNull() | (F.col("place") > F.col("used")))
        reply = unused.groupBy("codcat").agg(F.min(F.struct("place", "status", "given")).alias("r"))
        answered = materialize(sent.join(reply, "codcat", "left"))
        done.append(answered.filter(F.col("r").isNull()).select(*STATE))
        ok = F.col("r.status") != "error"
        moved = ~F.col("r.given").eqNullSafe(F.col("woocommerce_id"))
        todo = answered.filter(F.col("r").isNotNull()).select(
            "codcat", F.when(ok, F.col("r.given")).otherwise(F.col("woocommerce_id")).alias("woocommerce_id"),
            (F.col("replies_used") + 1).alias("replies_used"), (~ok | moved).alias("pending"),
            F.when(ok, F.col("descat")).otherwise(F.col("name")).alias("name"), "descat",
            (F.col("settled") | ok).alias("settled"), F.col("r.place").alias("used"))
        if todo.isEmpty():
            break
        rounds += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    result = materialize(result)
    return Settled(result, _left(events, result, categories, outbox), rounds)


def _left(events: DataFrame, result: DataFrame, categories: DataFrame, outbox: DataFrame) -> DataFrame:
    """The category events that are still pending: those of categories never settled, and one
    for each whose new shop id could not be sent."""
    kept = events.join(result.filter("settled").select("codcat"), "codcat", "left_anti")
    current = current_categories(categories).select("codcat", F.coalesce("activo", F.lit(0)).alias("activo"),
                                                    F.coalesce(F.trim("descat"), F.lit("")).alias("descripcion"))
    raised = result.filter(F.col("settled") & F.col("pending")).select("codcat", "woocommerce_id").join(current, "codcat").select(
        F.lit(OB.CATEGORY_TYPE).cast("tinyint").alias("tipo"), F.lit("U").alias("crud"), F.col("codcat").cast("string").alias("codigo_item"),
        to_json_keep_nulls(F.struct("descripcion", "woocommerce_id", "activo")).alias("infojson"))
    columns = ["tipo", "crud", "codigo_item", "infojson"]
    fresh = kept.filter("captured").select(*columns).unionByName(raised)
    last = outbox.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return kept.filter(~F.col("captured")).select("id", *columns, "fecha_transaccion").unionByName(
        number_rows_any_order(fresh, last + 1, "id"), allowMissingColumns=True)


def outbox_after(outbox: DataFrame, settled: Settled, run_time) -> DataFrame:
    """The outbox with no category events but those still pending."""
    events = settled.events.withColumn("fecha_transaccion", F.coalesce("fecha_transaccion", F.lit(run_time).cast("timestamp_ntz")))
    return outbox.filter(F.col("tipo") != OB.CATEGORY_TYPE).unionByName(events, allowMissingColumns=True)
