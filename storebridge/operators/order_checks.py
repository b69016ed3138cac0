"""Questions about web orders after they arrived: can the stock serve them, were
they charged the right price, and did their status change?

All functions take the parsed orders of ``orders.parse_orders``.  One SKU can
hold a large share of all items and price events, so running totals and
as-of lookups work in two steps: within a time slot of the SKU, and over the
much smaller table of its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storebridge.functions.text import strip_ws
from storebridge.operators.orders import status_code
from storebridge.operators.outbox import decode_payloads
from storebridge.operators.snapshots import stock_in_store
from storebridge.session import materialize
from storebridge.sources.tables import current_rows

# Shop order statuses that still wait for goods.
OPEN_STATUSES = ["pending", "processing", "on-hold"]

# Slots of undated orders come after every hour that a date can name.
UNDATED = 1 << 60

EARLIER = (Window.unboundedPreceding, -1)


def _one_delivery(parsed: DataFrame, pick, *fields: str) -> DataFrame:
    """``fields`` of one accepted delivery per order: the newest with
    ``F.max_by``, the first with ``F.min_by``.  Orders without an id are left out."""
    chosen = pick(F.struct(*fields), F.struct("received_at", "delivery_id"))
    return (parsed.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(chosen.alias("d"))
            .select("order_id", "d.*"))


def _items(orders: DataFrame, value: str) -> DataFrame:
    """A row per line item, numbered from 1, with its trimmed SKU and ``value``."""
    return (orders.select("order_id", "date_created", F.posexplode("line_items").alias("p", "item"))
            .select("order_id", (F.col("p") + 1).cast("int").alias("item_no"), strip_ws(F.col("item.sku")).alias("sku"),
                    F.col(f"item.{value}").alias(value), "date_created"))


def allocate_order_stock(parsed: DataFrame, stock: DataFrame, store: str = "01") -> DataFrame:
    """Share out one store's current stock among the open orders, oldest first.

    Each item gets what is left of its SKU, up to its quantity.  Orders without
    a date come last.
    """
    newest = _one_delivery(parsed, F.max_by, "status", "date_created", "line_items")
    items = _items(newest.filter(F.col("status").isin(OPEN_STATUSES)), "quantity").filter(
        (F.col("sku") != "") & (F.col("quantity") > 0))
    made = F.col("date_created")
    hour = F.unix_date(F.to_date(made)).cast("bigint") * 24 + F.hour(made)
    items = materialize(items.withColumn("slot", F.coalesce(hour, F.lit(UNDATED) + F.floor(F.col("order_id") / 1000))))

    by_sku = Window.partitionBy("sku").orderBy("slot").rowsBetween(*EARLIER)
    slots = items.groupBy("sku", "slot").agg(F.sum("quantity").alias("asked"))
    slots = slots.withColumn("before", F.coalesce(F.sum("asked").over(by_sku), F.lit(0))).drop("asked")
    at_hand = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0))
    slots = slots.join(stock_in_store(stock, store), "sku", "left").select(
        "sku", "slot", (at_hand - F.col("before")).alias("left_for_slot"))

    in_slot = (Window.partitionBy("sku", "slot").orderBy(made.asc_nulls_last(), "order_id", "item_no")
               .rowsBetween(*EARLIER))
    served = items.withColumn("ahead", F.coalesce(F.sum("quantity").over(in_slot), F.lit(0))).join(slots, ["sku", "slot"])
    got = F.greatest(F.least("quantity", F.col("left_for_slot") - F.col("ahead")), F.lit(0)).cast("decimal(15,4)")
    return served.select("order_id", "item_no", "sku", "quantity", got.alias("allocated"),
                         (F.col("quantity") - got).cast("decimal(15,4)").alias("missing"))


def restock_orders(allocated: DataFrame, stock: DataFrame, store: str = "01") -> DataFrame:
    """Where to get what the open orders lack (``allocated`` from ``allocate_order_stock``).

    The other stores give in order of their stock, the largest first, each up to all it
    has.  What they cannot give has no ``source``: it must be bought.
    """
    need = allocated.groupBy("sku").agg(F.sum("missing").alias("need")).filter(F.col("need") > 0)
    others = current_rows(stock).filter((strip_ws("codtda") != store) & (F.col("stock") > 0))
    givers = others.groupBy(strip_ws("coditm").alias("sku"), strip_ws("codtda").alias("source")).agg(F.max("stock").alias("has"))
    # One row per store: a SKU has as many as there are stores.
    ahead = Window.partitionBy("sku").orderBy(F.desc("has"), "source").rowsBetween(*EARLIER)
    asked = materialize(givers.join(need, "sku").withColumn("left_open", F.col("need") - F.coalesce(F.sum("has").over(ahead), F.lit(0))))
    quantity = lambda c: c.cast("decimal(25,4)").alias("quantity")
    sent = asked.filter(F.col("left_open") > 0).select("sku", "source", quantity(F.least("has", "left_open")))
    at_hand = asked.groupBy("sku").agg(F.sum("has").alias("has"))
    short = F.col("need") - F.coalesce("has", F.lit(0))
    bought = need.join(at_hand, "sku", "left").filter(short > 0)
    return sent.unionByName(bought.select("sku", F.lit(None).cast("string").alias("source"), quantity(short)))


def reconcile_orders(parsed: DataFrame, outbox: DataFrame, proformas: DataFrame, lines: DataFrame) -> DataFrame:
    """What the shop charged for each web order beside what the ERP booked for it.

    ``verdict`` is the first that applies: the order is unknown to the shop
    (not_in_shop), has no quotation (not_booked) or several (booked_twice), its three
    totals are not all equal (differs), or all is well (ok).
    """
    charged = _one_delivery(parsed, F.max_by, "total").select("order_id", F.col("total").alias("shop_total"), F.lit(True).alias("seen"))
    ledger = outbox.filter((F.col("tipo") == 3) & F.col("id_venta").isNotNull()).select(
        F.col("id_venta").alias("order_id"), F.col("id_proforma").alias("negr")).distinct()
    sums = lines.join(ledger.select("negr"), "negr", "left_semi").groupBy("negr").agg(F.sum("pventatot").alias("of_lines"))
    quoted = ledger.join(proformas.select("negr", "pventa"), "negr").join(sums, "negr", "left").groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum("pventa").alias("booked"), F.sum("of_lines").alias("of_lines"))
    j = charged.join(ledger.select("order_id").distinct(), "order_id", "full").join(quoted, "order_id", "left").select(
        "order_id", "seen", "shop_total", F.coalesce("n", F.lit(0)).cast("bigint").alias("quotations"),
        F.col("booked").cast("decimal(28,2)").alias("booked_total"), F.col("of_lines").cast("decimal(28,2)").alias("lines_total"))
    equal = (F.col("shop_total") == F.col("booked_total")) & (F.col("booked_total") == F.col("lines_total"))
    verdict = (F.when(F.col("seen").isNull(), "not_in_shop").when(F.col("quotations") == 0, "not_booked")
               .when(F.col("quotations") > 1, "booked_twice").when(F.coalesce(equal, F.lit(False)), "ok").otherwise("differs"))
    return j.select("order_id", "shop_total", "quotations", "booked_total", "lines_total", verdict.alias("verdict"))


def order_price_check(parsed: DataFrame, outbox: DataFrame) -> DataFrame:
    """What each ordered item was charged against the ERP price in force when the
    order was placed: the newest price event of its SKU up to that moment."""
    items = materialize(_items(_one_delivery(parsed, F.min_by, "date_created", "line_items"), "price"))
    can_ask = F.coalesce((F.col("sku") != "") & F.col("date_created").isNotNull(), F.lit(False))
    asked = items.filter(can_ask).withColumnRenamed("date_created", "at")

    events = (outbox.filter(F.col("tipo") == 9).withColumn("sku", strip_ws("codigo_item"))
              .join(asked.select("sku").distinct(), "sku", "left_semi"))
    prices = decode_payloads(events, keep=["sku", "fecha_transaccion"]).filter(F.col("precio").isNotNull()).select(
        "sku", F.col("fecha_transaccion").alias("at"), F.struct("fecha_transaccion", "id", "precio").alias("known"))
    line = materialize(prices.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at")))

    by_sku = Window.partitionBy("sku").orderBy("day").rowsBetween(*EARLIER)
    days = line.groupBy("sku", "day").agg(F.max("known").alias("known"))
    days = days.select("sku", "day", F.max("known").over(by_sku).alias("opening"))
    # At the same moment the price event comes first, so it counts for the order.
    so_far = (Window.partitionBy("sku", "day").orderBy("at", F.col("known").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = (line.withColumn("latest", F.max("known").over(so_far)).filter(F.col("order_id").isNotNull())
              .join(days, ["sku", "day"]).withColumn("in_force", F.coalesce("latest", "opening")["precio"]))
    rest = items.filter(~can_ask).withColumn("in_force", F.lit(None).cast("decimal(18,2)"))
    columns = ["order_id", "item_no", "sku", F.col("price").alias("charged"), "in_force"]
    return priced.select(*columns).unionByName(rest.select(*columns)).withColumn(
        "difference", F.col("charged") - F.col("in_force"))


def refresh_order_status(parsed: DataFrame, outbox: DataFrame) -> DataFrame:
    """Ledger rows whose status code differs from the newest status the shop reported.
    Statuses without a code change nothing."""
    newest = (_one_delivery(parsed, F.max_by, "status")
              .select(F.col("order_id").alias("id_venta"), status_code(F.col("status")).alias("new_status"))
              .filter(F.col("new_status").isNotNull()))
    booked = outbox.filter(F.col("tipo") == 3).join(newest, "id_venta")
    return booked.filter(~F.col("ecommerce_status").eqNullSafe(F.col("new_status"))).select(
        "id", "id_venta", "id_proforma", F.col("ecommerce_status").alias("old_status"), "new_status")


def with_new_status(outbox: DataFrame, changes: DataFrame) -> DataFrame:
    """The outbox with the status codes of ``changes``; only ledger rows are joined."""
    ledger = outbox.filter(F.col("tipo") == 3).join(changes.select("id", "new_status"), "id", "left")
    ledger = ledger.withColumn("ecommerce_status", F.coalesce("new_status", "ecommerce_status"))
    return outbox.filter(F.col("tipo") != 3).unionByName(ledger.select(*outbox.columns))
