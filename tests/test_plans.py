"""Plan checks over every job: no Python evaluation, no unpartitioned window
over a large input, filters and column pruning reaching the outbox scan."""

import inspect
import re

import pytest

from storebridge import jobs
from storebridge.operators import outbox as OB
from storebridge.sources.tables import Tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
JOBS = [f for name, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "root"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_runs_on_the_jvm_only(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not PYTHON_NODES.search(plan)
    for line in plan.splitlines():
        node = line.strip().lstrip(":+- ")
        if node.startswith("Window ["):
            # A window prints [functions], [partition keys], [order]; an empty
            # key list is left out.  The only window without keys sums the
            # per-range row counts of the distributed numbering (one row per
            # range), never a large input.
            groups = re.findall(r"\], \[", node)
            partitioned = len(groups) >= 2
            assert partitioned or "windowspecdefinition(_range" in node, node


def test_outbox_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(jobs.compact_outbox(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    assert all("PushedFilters: [IsNull(fecha_actualizacion_stock)" in s for s in scans)
    # The grouping pass reads only the key columns, never the payload text.
    assert any("infojson" not in s.split("ReadSchema:")[1] for s in scans)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_rows_funnel_into_one_task(spark, sf0001, job):
    """Data never meets in a single partition: the only single-partition
    exchanges carry one partial aggregate per input partition (a global max or
    count) or one count per numbering range, and no join pairs every row with
    every other."""
    plan = _plan(job(spark, sf0001))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1].strip().lstrip(":+- ")
            assert re.match(r"(Hash|Sort)Aggregate\(keys?=\[(_range#\d+)?\]", child), child


def test_compaction_without_a_limit_moves_the_outbox_once(spark, sf0001):
    plan = _plan(OB.compact_outbox(Tables(spark, sf0001).sync_outbox, None, by_store=True))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
