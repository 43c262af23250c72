"""Physical plans: no Python UDFs, no Cartesian products, filters reach the scan."""

import pytest

from snapledger.plans import catalog_queries as q
from snapledger.sources.sinks import read_daily_fact
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "stage_models", "latest_models", "latest_row_per_key", "provider_daily_summary_approx",
    "price_as_of", "cheaper_this_week", "star_join_daily", "delisted_models", "model_version_timeline",
    "check_duplicate_keys", "envelope_explode",
])
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_history_shuffles_once_on_model(spark):
    plan = _plan(q._history(spark, data_dir("sf0.001")))
    assert plan.count("hashpartitioning(model_id") == 1


def test_daily_fact_is_partition_pruned(spark):
    daily = q.daily_price_fact(spark, data_dir("sf0.001"))
    path = daily.inputFiles()[0].split("/snapshot_date=")[0]
    series = read_daily_fact(spark, path).where("snapshot_date = date'2026-10-01' and provider = 'nimbuslabs'")
    plan = _plan(series)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "PushedFilters: [IsNotNull(provider), EqualTo(provider,nimbuslabs)]" in plan


def test_staging_reads_only_needed_columns(spark):
    plan = _plan(q.stage_models(spark, data_dir("sf0.001")))
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["_history", "_dimension", "latest_models"])
def test_record_text_is_not_carried(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "raw_json" not in plan
