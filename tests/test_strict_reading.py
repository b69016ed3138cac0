"""Small made-up cases for strict JSON, barcodes, key masking and streamed folders."""

from datetime import datetime

from pyspark.sql import functions as F

from storebridge.functions.json import parse_strict
from storebridge.operators.outbox import redact_errors
from storebridge.operators.sync import product_patches
from storebridge.streaming.sources import landed_stream


def test_only_one_complete_json_value_is_read(spark):
    texts = {'{"a":1}': True, ' [1, 2] ': True, '{"a":1}{"b":2}': False, '{"a":1} }': False, '{"a":1} junk': False,
             '1],[2': False, '1,2': False, "": False, '{"a":1': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_strict(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_barcodes_differ_between_null_and_empty(spark):
    shop = spark.createDataFrame(
        [(n, str(n), "x", ean, "U", 1.0, []) for n, ean in ((1, None), (2, ""), (3, None), (4, ""))],
        "id long, sku string, name string, ean string, short_description string, low_stock_amount double, "
        "categories array<struct<id:int>>")
    codes = {1: None, 2: None, 3: "", 4: ""}
    events = spark.createDataFrame(
        [(10 + n, 6, "U", str(n), None, None, '{"descripcion":"x","codean":%s}' % ("null" if c is None else '""'),
          datetime(2026, 1, 1)) for n, c in codes.items()],
        "id long, tipo int, crud string, codigo_item string, codigo_tienda string, stock decimal(15,4), infojson string, "
        "fecha_transaccion timestamp_ntz")
    changed = {r.shop_id: "ean" in r.changed for r in product_patches(events, shop).collect()}
    # Decoding reads an empty barcode as none.
    assert changed == {1: False, 2: True, 3: False, 4: True}


def test_only_words_that_are_keys_are_masked(spark):
    # Invented keys.
    rows = spark.createDataFrame([("stock_quantity ck_12ab and cs_9f",)], "message string")
    assert redact_errors(rows).first().message == "stock_quantity ck_XXXXX and cs_XXXXX"


def test_a_table_is_streamed_from_one_file_or_many(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/webhook_deliveries.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/webhook_deliveries.parquet")
    for n, folder in enumerate((sf0001, str(tmp_path))):
        query = (landed_stream(spark, folder, "webhook_deliveries", files="webhook_deliveries.parquet").writeStream
                 .format("parquet").option("path", f"{tmp_path}/out{n}").option("checkpointLocation", f"{tmp_path}/c{n}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.read.parquet(f"{tmp_path}/out{n}").count() == table.count()
