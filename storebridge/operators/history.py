"""What the ERP said about each SKU at any time, rebuilt from the change log.

One SKU can carry a tenth of all events.  Values are therefore carried forward within
a day of the SKU, and from day to day over the much smaller table of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storebridge.functions.text import sku_key, strip_ws
from storebridge.operators.outbox import decode_payloads
from storebridge.session import materialize

FIELDS = ["name", "active", "price", "stock"]

PRODUCT_HISTORY_SQL = """
WITH e AS (SELECT trim(codigo_item) AS sku, fecha_transaccion AS ts, id, tipo, stock, trim(codigo_tienda) AS store,
                  CASE WHEN json_valid(infojson) THEN infojson END AS j
           FROM sync_outbox WHERE tipo IN (6, 8, 9) AND trim(codigo_item) <> ''),
     v AS (SELECT sku, ts, id,
                  CASE WHEN tipo = 6 THEN nullif(trim(j->>'$.descripcion'), '') END AS name,
                  CASE WHEN tipo = 6 THEN TRY_CAST(j->>'$.activo' AS INT) END AS active,
                  CASE WHEN tipo = 9 THEN TRY_CAST(j->>'$.precio' AS DECIMAL(18,2)) END AS price,
                  CASE WHEN tipo = 8 AND store = '01' THEN stock END AS stock FROM e),
     s AS (SELECT sku, ts, id, last_value(name IGNORE NULLS) OVER w AS name, last_value(active IGNORE NULLS) OVER w AS active,
                  last_value(price IGNORE NULLS) OVER w AS price, last_value(stock IGNORE NULLS) OVER w AS stock
           FROM v WINDOW w AS (PARTITION BY sku ORDER BY ts, id ROWS UNBOUNDED PRECEDING)),
     m AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY sku, ts ORDER BY id DESC) = 1),
     c AS (SELECT *, lag({'n': name, 'a': active, 'p': price, 's': stock}, 1, {'n': NULL, 'a': NULL, 'p': NULL, 's': NULL})
                     OVER (PARTITION BY sku ORDER BY ts) AS b FROM m)
SELECT sku, ts AS valid_from, lead(ts) OVER (PARTITION BY sku ORDER BY ts) AS valid_to, name, active, price, stock
FROM c WHERE name IS DISTINCT FROM b.n OR active IS DISTINCT FROM b.a OR price IS DISTINCT FROM b.p OR stock IS DISTINCT FROM b.s
"""


def product_history(outbox: DataFrame, store: str = "01") -> DataFrame:
    """Per SKU, each longest period in which its name, active flag, price and stock in
    ``store`` stayed the same.

    A null in an event leaves its field as it was.  Events of one instant are one
    change, in which the highest id counts.  The newest period has no end.
    """
    events = outbox.filter(F.col("tipo").isin(6, 8, 9)).withColumn("sku", sku_key("codigo_item")).filter(F.col("sku").isNotNull())
    told = decode_payloads(events, keep=["sku", "fecha_transaccion", "codigo_tienda", "stock"])
    is_type = lambda n: F.col("tipo") == n
    values = {"name": F.when(is_type(6), F.col("descripcion")), "active": F.when(is_type(6), F.col("activo")),
              "price": F.when(is_type(9), F.col("precio")),
              "stock": F.when(is_type(8) & (strip_ws("codigo_tienda") == store), F.col("stock"))}
    told = told.select("sku", F.col("fecha_transaccion").alias("at"), "id", *[v.alias(f) for f, v in values.items()])

    def newest(order: str) -> list:
        return [F.max_by(f, F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in FIELDS]

    changes = told.filter(F.coalesce(*[F.col(f).cast("string") for f in FIELDS]).isNotNull()).groupBy("sku", "at").agg(*newest("id"))
    changes = materialize(changes.withColumn("day", F.to_date("at")))

    by_sku = Window.partitionBy("sku").orderBy("day")
    earlier = by_sku.rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("sku", "day").agg(*newest("at")).select(
        "sku", "day", F.struct(*[F.last(f, True).over(earlier).alias(f) for f in FIELDS]).alias("opening"))
    in_day = Window.partitionBy("sku", "day").orderBy("at")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*[F.coalesce(F.last(f, True).over(so_far), F.col(f"opening.{f}")).alias(f) for f in FIELDS])
    stated = changes.join(days, ["sku", "day"]).withColumn("state", state)
    before = F.coalesce(F.lag("state").over(in_day), F.col("opening"))
    periods = materialize(stated.withColumn("before", before).filter(~F.col("state").eqNullSafe(F.col("before")))
                          .select("sku", "day", "at", "state"))

    following = periods.groupBy("sku", "day").agg(F.min("at").alias("first")).select(
        "sku", "day", F.lead("first").over(by_sku).alias("next_day"))
    return periods.join(following, ["sku", "day"]).select(
        "sku", F.col("at").alias("valid_from"), F.coalesce(F.lead("at").over(in_day), "next_day").alias("valid_to"), "state.*")
