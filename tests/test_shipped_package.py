"""Workers that get the package only through ``addPyFile`` can run the order stream."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import storebridge

# The secret is made up; it signs the sample deliveries.
RUN = """
import sys
sys.path.insert(0, sys.argv[1])
from storebridge import jobs
from storebridge.session import build_session
spark = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                               "spark.storebridge.webhookSecret": "wh-demo-secret-7Qx2"})
spark.sparkContext.addPyFile(sys.argv[1])
print("outcomes:", jobs.order_stream(spark, sys.argv[2]).count())
"""


def test_order_stream_runs_from_a_shipped_package(spark, sf0001, tmp_path):
    package = shutil.make_archive(str(tmp_path / "package"), "zip", Path(storebridge.__file__).parents[1], "storebridge")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", RUN, package, sf0001], cwd=tmp_path, env=env, capture_output=True, text=True)
    deliveries = spark.read.parquet(f"{sf0001}/webhook_deliveries.parquet").select("delivery_id").distinct().count()
    assert f"outcomes: {deliveries}\n" in ran.stdout, ran.stderr[-2000:]
