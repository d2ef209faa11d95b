"""Plan checks: built-in batch jobs stay on the JVM, row-level orderings never use one partition,
and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from txnrisk.plans import encoding as en
from txnrisk.plans import evaluation as ev
from txnrisk.plans import features as ft
from txnrisk.plans import splits as sp

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

ROW_LEVEL_JOBS = {
    "history_features": ft.history_features,
    "velocity": ft.velocity,
    "chronological_rank": ft.chronological_rank,
    "split_four_way": sp.split_four_way,
    "frequency_encode": en.frequency_encode_job,
    "three_tier_decision": ev.three_tier_decision,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL_JOBS))
def test_no_python_and_no_single_partition(spark, small_dir, name):
    plan = _plan(ROW_LEVEL_JOBS[name](spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("SinglePartition" not in w for w in windows)
    assert "Exchange SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(ft.velocity(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "card_txn" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema: "):]
        assert "v12" not in schema and "p_emaildomain" not in schema


@pytest.mark.parametrize("job", [ft.rolling_amount_stats, ft.history_features])
def test_history_windows_only_run_on(spark, small_dir, job):
    """A frame that slides along with its row would read the whole window again for each row."""
    plan = _plan(job(spark, small_dir))
    assert "specifiedwindowframe(RowFrame, unboundedpreceding$()" in plan
    assert "RangeFrame, -" not in plan


@pytest.mark.parametrize("job", [en.frequency_encode_job, en.count_encode_job, en.ordinal_encode_job, en.interaction_encode])
def test_encoders_fit_once(spark, small_dir, job):
    """The table is split and the encoders are fitted before the joins, not again within each of them."""
    plan = _plan(job(spark, small_dir))
    assert "card_txn" not in plan and "Window [" not in plan and "Generate" not in plan


def test_static_features_join_before_they_widen_rows(spark, small_dir):
    plan = en.static_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join", 1)
    assert "hour_sin" in above and "hour_sin" not in below


def test_split_does_not_broadcast_a_row_for_each_transaction(spark, small_dir):
    plan = _plan(sp.labelled_split(spark, small_dir, ["card4"]))
    assert "SortMergeJoin [transaction_id" in plan and "BroadcastHashJoin [transaction_id" not in plan


def test_split_moves_wide_rows_whole(spark, small_dir):
    """Repeats are dropped without an aggregate for each of the many columns."""
    split = sp.labelled_split(spark, small_dir)
    wide = [line for line in _plan(split).splitlines() if "Aggregate" in line and "v12" in line]
    assert not wide and split.count() == split.select("transaction_id").distinct().count()
