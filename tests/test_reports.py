"""Reports over a small made-up catalogue, with their rows written out."""

import datetime as dt
from decimal import Decimal as Dec

import pytest

from snapledger.plans import checks, marts, reports
from snapledger.plans import history as hist
from snapledger.plans.staging import stage_models
from tests.rows import D, raw_rows, record

#: Price per million tokens of input and output, and context length of a/m on each day; -1 is variable pricing.
STEPS = [("1", "2", 8192), ("0.9", "2", 8192), ("1.2", "2", 8192), ("1", "3", 8192), ("-1", "-1", 8192), ("-1", "-1", 16384)]


@pytest.fixture(scope="module")
def tables(spark):
    days = {}
    for i, (prompt, completion, ctx) in enumerate(STEPS):
        big = "5e-6" if i == 5 else "1e-5"
        days[D[i]] = [record("a/m", prompt=f"{prompt}e-6", completion=f"{completion}e-6", ctx=ctx),
                      record("c/big", prompt=big, completion=big, ctx=1_000_000, name="Big One" if i == 5 else "Big")]
    days[D[0]].append(record("b/free", prompt="0", completion="0"))
    raw = raw_rows(spark, days)
    rows = hist.resolve_day_rows(spark, raw)
    versions = hist.model_price_history(rows)
    return {"raw": raw, "versions": versions, "changes": marts.price_change_fact(versions).cache(),
            "dimension": marts.model_dimension(rows, versions).cache(), "daily": marts.daily_price_fact(stage_models(raw))}


def picked(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=str)


def test_cheaper_this_week(tables):
    found = reports.cheaper_this_week(tables["changes"], D[5])
    columns = ["price_change_id", "changed_on", "old_input_price", "new_input_price", "input_price_change_pct"]
    cheaper = [("a/m|2", D[1], Dec("1"), Dec("0.9"), Dec("-10")), ("c/big|2", D[5], Dec("10"), Dec("5"), Dec("-50"))]
    assert picked(found, *columns) == cheaper
    assert picked(reports.cheaper_this_week(tables["changes"], D[8]), *columns) == cheaper[1:]  # seven days after the first
    assert picked(reports.cheaper_this_week(tables["changes"], D[4]), *columns) == cheaper[:1]


def test_newest_and_biggest_moves(tables):
    assert picked(reports.latest_price_moves(tables["changes"], 2), "position", "price_change_id") == [(1, "c/big|2"), (2, "a/m|3")]
    assert picked(reports.biggest_moves(tables["changes"], 1), "direction", "position", "price_change_id", "input_price_change_pct") == [
        ("fall", 1, "c/big|2", Dec("-50")), ("rise", 1, "a/m|3", Dec("33.33"))]
    month, labels = dt.date(2026, 9, 1), ("limits_change", "mixed_price_change", "price_cut", "price_increase", "pricing_type_change")
    counts = reports.change_type_counts(tables["changes"])
    assert picked(counts, "provider", "month", "change_type", "change_count") == [*(("a", month, label, 1) for label in labels), ("c", month, "price_cut", 1)]


def test_versions(tables):
    deltas = hist.version_deltas(tables["versions"]).where("version_number < 5")
    assert picked(deltas, "model_id", "version_number", "input_diff", "output_diff") == [
        ("a/m", 2, Dec("-0.1"), Dec(0)), ("a/m", 3, Dec("0.3"), Dec(0)), ("a/m", 4, Dec("-0.2"), Dec(1)), ("c/big", 2, Dec(-5), Dec(-5))]
    timeline = hist.model_version_timeline(tables["versions"], tables["raw"])
    assert picked(timeline.where("model_id <> 'a/m'"), "model_id", "version_number", "valid_from", "valid_to", "loaded_days") == [
        ("b/free", 1, D[0], D[1], 1), ("c/big", 1, D[0], D[5], 5), ("c/big", 2, D[5], None, 1)]


def test_facts_with_the_dimension(tables):
    daily = marts.star_join_daily(tables["daily"], tables["dimension"])
    assert daily.count() == 13
    assert picked(daily.where(f"snapshot_date = '{D[0]}'"), "model_id", "blended_price_per_1m_tokens", "model_name", "is_active") == [
        ("a/m", Dec("1.25"), "A/M", True), ("b/free", Dec(0), "B/FREE", False), ("c/big", Dec(10), "Big One", True)]
    changes = marts.star_join_changes(tables["changes"], tables["dimension"]).where("model_id = 'c/big'")
    assert picked(changes, "price_change_id", "new_input_price", "current_model_name", "current_input_price", "price_version_count") == [
        ("c/big|2", Dec(5), "Big One", Dec(5), 2)]


def test_current_catalogue(tables):
    dimension = tables["dimension"]
    assert tuple(reports.market_kpis(dimension).first()) == (2, 0, 2, 1, Dec(5))
    assert picked(reports.pricing_mix(dimension), "*") == [("paid", 1, 0.5), ("variable", 1, 0.5)]
    assert picked(reports.provider_share(dimension), "*") == [(1, "a", 1, 0, 0.5), (2, "c", 1, 0, 0.5)]
    assert picked(reports.context_tiers(dimension), "*") == [("1M+", 1), ("under_32K", 1)]
    assert picked(reports.catalog_filter(dimension, search="BIG o"), "model_id") == [("c/big",)]
    assert picked(reports.catalog_filter(dimension, pricing_classes=["variable"], tiers=["under_32K"]), "model_id") == [("a/m",)]
    assert reports.catalog_filter(dimension, providers=["b"]).count() == 0


def test_negative_prices_are_listed(spark):
    columns = "model_snapshot_id string, input_price_per_1m_tokens decimal(18,6), output_price_per_1m_tokens decimal(18,6)"
    staged = spark.createDataFrame([("a", Dec(1), Dec(-1)), ("b", Dec(-2), None), ("c", Dec(0), Dec(1)), ("d", None, None)], columns)
    assert picked(checks.check_non_negative(staged), "model_snapshot_id") == [("a",), ("b",)]
