"""Small made-up inputs whose results are written out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapledger.functions.casts import safe_bigint, safe_decimal
from snapledger.plans import catalog_queries, checks, marts, reports
from snapledger.plans.history import model_price_history, resolve_day_rows
from snapledger.plans.staging import stage_models
from snapledger.sources import landing
from snapledger.sources.landing import MissingLandingDays, check_envelope, envelope_records
from snapledger.sources.raw_table import create_raw_table, read_raw
from tests.compare import data_dir
from tests.rows import D, files_rows, raw_rows, record


@pytest.mark.parametrize(("text", "number", "price"), [
    ("12", 12, Decimal(12)), ("128000\n", None, None), (" 0.5 ", None, None), ("1e-3", None, Decimal("0.001")),
    ("1e-25", None, Decimal("1e-24")), ("-1e-30", None, Decimal("-1e-24")), ("0e5", None, Decimal(0)), ("n/a", None, None),
])
def test_casts_are_exact(spark, text, number, price):
    row = spark.createDataFrame([(text,)], "t string").selectExpr(safe_bigint("t"), safe_decimal("t")).first()
    assert tuple(row) == (number, price)


def test_envelopes_hold_one_json_value(spark, monkeypatch):
    day = dt.date(2026, 9, 1)
    bodies = {"good": '{"data": []}', "tail": '{"data": []} xyz', "two": '{"data": []} {"data": []}',
              "comma": '{"data": []}, 1', "end": '{"data": []},"end"', "bracket": '{"data": []}] x', "quotes": "{'data': [{'id': 'a'}]}",
              "line break": '{"data": ["a\nb"]}', "not a number": '{"data": [NaN]}', "object": '{"data": {}}', "null": '{"data": null}', "list": "[1]", "cut": '{"data": [', "repeated key": '{"data": [{"id": "a", "id": "b"}]}'}
    files = files_rows(spark, [(name, day, body) for name, body in bodies.items()])
    invalid = ("tail", "two", "comma", "end", "bracket", "quotes", "line break", "not a number", "cut")
    problems = {**dict.fromkeys(invalid, "invalid_json"), "list": "not_object", "object": "data_not_list", "null": "no_data"}
    assert {r["file_path"]: r["problem"] for r in check_envelope(files).collect()} == problems
    records = sorted(map(tuple, envelope_records(files).select("source_file", "raw_json").collect()))
    monkeypatch.setattr(landing, "WHOLE_BYTES", 0)  # as for bodies too large to be parsed in one go
    assert {r["file_path"]: r["problem"] for r in check_envelope(files).collect()} == problems
    assert sorted(map(tuple, envelope_records(files).select("source_file", "raw_json").collect())) == records


def test_last_value_of_a_repeated_key_counts(spark):
    text = '{"name": "a", "name": "b", "pricing": {"prompt": "1", "prompt": "0.000002"}}'
    raw = raw_rows(spark, {D[0]: [record("a/m")]}).withColumn("raw_json", F.lit(text))
    row = stage_models(raw).first()
    assert (row["model_name"], row["input_price_per_1m_tokens"]) == ("b", Decimal(2))


def test_price_index_alternatives_and_alerts(spark):
    def model(name, price, ctx=8192):
        return record(name, prompt=price, completion=price, ctx=ctx, architecture={"modality": "text"})

    days = {D[0]: [model("a/m", "0.000004"), model("b/m", "0.000001")], D[1]: [model("a/m", "0.000001"), model("b/m", "0.000001")],
            D[2]: [model("c/m", "0.000001")], D[3]: [model("a/m", "0.000009"), model("c/m", "0.000002", 16384)]}
    rows = resolve_day_rows(spark, raw_rows(spark, days))
    index = reports.market_price_index(rows).orderBy("snapshot_date").collect()
    assert [(r["matched_models"], round(r["price_index"], 6)) for r in index] == [(0, 100), (2, 50), (0, 50), (1, 100)]
    found = reports.cheaper_alternatives(rows.where(F.col("snapshot_date") == D[3])).collect()
    assert [tuple(r) for r in found] == [("a/m", Decimal(9), "c/m", Decimal(2))]
    changes = marts.price_change_fact(model_price_history(rows))
    alerts = reports.alerts_by_provider(changes, 50).orderBy("provider").collect()
    assert [tuple(r) for r in alerts] == [(dt.date(2026, 8, 31), "a", 2), (dt.date(2026, 8, 31), "c", 1)]


def test_reconciliation_lists_differences(spark):
    landed = raw_rows(spark, {D[0]: [record("same"), record("same"), record("lost"), record("priced")]})
    raw = raw_rows(spark, {D[0]: [record("same"), record("extra"), record("priced", prompt="0.5")]})
    found = checks.reconcile_raw_with_landing(landed, raw).collect()
    assert {r["model_id"]: r["difference"] for r in found} == {
        "lost": "not_in_raw", "extra": "not_in_landing", "priced": "values_differ"}


def test_raw_table_can_be_created_twice(spark, tmp_path):
    path = str(tmp_path / "raw")
    create_raw_table(spark, path)
    create_raw_table(spark, path)
    assert read_raw(spark, path).count() == 0


@pytest.fixture(scope="module")
def catalogue(spark):
    """One model that changes in every way, and one that is free and later gone."""
    steps = [("0.000001", "0.000002", 8192), ("0.0000009", "0.000002", 8192), ("0.0000012", "0.000002", 8192),
             ("0.000001", "0.000003", 8192), ("-1", "-1", 8192), ("-1", "-1", 16384)]
    days = {D[i]: [record("a/m", prompt=p, completion=c, ctx=ctx)] for i, (p, c, ctx) in enumerate(steps)}
    days[D[0]].append(record("b/free", prompt="0", completion="0"))
    rows = resolve_day_rows(spark, raw_rows(spark, days))
    return rows, model_price_history(rows)


def test_change_labels_and_percentages(catalogue):
    changes = marts.price_change_fact(catalogue[1]).orderBy("version_number").collect()
    got = [(r["version_number"], r["change_type"], r["input_price_change_pct"], r["output_price_change_pct"]) for r in changes]
    assert got == [
        (2, "price_cut", Decimal("-10.00"), Decimal("0.00")), (3, "price_increase", Decimal("33.33"), Decimal("0.00")),
        (4, "mixed_price_change", Decimal("-16.67"), Decimal("50.00")), (5, "pricing_type_change", None, None),
        (6, "limits_change", None, None)]


def test_dimension_rows(catalogue):
    rows = marts.model_dimension(*catalogue).orderBy("model_id").collect()
    got = [(r["model_id"], r["provider"], r["first_seen_date"], r["last_seen_date"], r["is_active"], r["is_free"],
            r["is_variable_pricing"], r["context_length"], r["price_version_count"]) for r in rows]
    assert got == [("a/m", "a", D[0], D[5], True, False, True, 16384, 6), ("b/free", "b", D[0], D[0], False, True, False, 8192, 1)]


def test_checks_report_failing_rows(spark, catalogue):
    changes = marts.price_change_fact(catalogue[1])
    assert checks.check_accepted_values(changes).count() == 0
    odd = changes.withColumn("change_type", F.when(F.col("version_number") == 2, "surprise").otherwise(F.col("change_type")))
    assert [tuple(r) for r in checks.check_accepted_values(odd).collect()] == [("surprise", 1)]
    daily, dimension = spark.createDataFrame([("a",), ("b",), ("b",)], "model_id string"), spark.createDataFrame([("a",)], "model_id string")
    assert [tuple(r) for r in checks.check_relationships(daily, dimension).collect()] == [("b", 2)]


def test_current_reports_equal_those_on_the_dimension(spark):
    folder = data_dir("odd")
    dimension = catalog_queries._dimension(spark, folder)
    for name in ("market_kpis", "pricing_mix", "provider_share", "context_tiers"):
        got = sorted(map(str, getattr(catalog_queries, name)(spark, folder).collect()))
        assert got == sorted(map(str, getattr(reports, name)(dimension).collect())), name


def test_sudden_drop(spark):
    """Day 2 loses one of 20 models, which is just allowed; day 3 was never loaded; day 4 loses two of 20 and gains two."""
    models = [f"p/m{i:02}" for i in range(22)]
    listed = {D[0]: models[:20], D[1]: models[1:21], D[3]: [*models[3:21], "new/a", "new/b"]}
    raw = raw_rows(spark, {day: [record(model) for model in names] * 2 for day, names in listed.items()})
    assert sorted(map(tuple, checks.check_sudden_drop(raw).collect())) == [
        (D[1], D[0], 20, 1, 5.0, True), (D[3], D[1], 20, 2, 10.0, False)]
