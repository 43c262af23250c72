"""Landing and loading: verdicts, idempotent day replacement, untouched other days."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from snapledger.plans import history as hist
from snapledger.plans import jobs
from snapledger.session import new_work_dir
from snapledger.sources import landing
from snapledger.sources.raw_table import read_raw, replace_days, seed_raw_table
from tests.rows import D, catalogue_days, envelope, files_rows, record

R = dt.datetime(2026, 9, 20, 9)


def _files(spark):
    many = [record(f"p{i}/m") for i in range(60)]
    return files_rows(spark, [
        ("landing/a-1.json", D[1], envelope(many[:30])),
        ("landing/a-2.json", D[1], envelope(many[30:], {"meta": {"n": 30}})),
        ("landing/b-1.json", D[2], envelope(many[:10])),
        ("landing/c-1.json", D[3], envelope(many + [record("p0/m")])),
        ("landing/d-1.json", D[5], '{"data": {"x": 1}}'),
        ("landing/d-2.json", D[5], '{"data": [1, 2'),
        ("landing/e-1.json", D[6], envelope(many[:59] + [{"id": "", "pricing": None}])),
    ])


def test_envelope_checks(spark):
    files = _files(spark)
    bad = {r["file_path"]: r["problem"] for r in landing.check_envelope(files).collect()}
    assert bad == {"landing/d-1.json": "data_not_list", "landing/d-2.json": "invalid_json"}
    vol = {r["snapshot_date"]: (r["record_count"], r["passed"]) for r in landing.check_min_volume(files).collect()}
    assert vol[D[1]] == (60, True) and vol[D[2]] == (10, False) and vol[D[5]] == (0, False)
    dup = {r["snapshot_date"]: r["duplicate_count"] for r in landing.check_duplicate_keys(files).collect()}
    assert dup[D[3]] == 1 and dup[D[1]] == 0
    req = [(r["source_file"], r["record_index"], r["problem"]) for r in landing.check_required_fields(files).collect()]
    assert req == [("landing/e-1.json", 59, "missing_id")]


def test_landing_scan_fails_on_missing_day(spark):
    files = _files(spark)
    assert landing.landing_scan(files, D[1], D[3]).count() == 4
    with pytest.raises(landing.MissingLandingDays, match=str(D[4])):
        landing.landing_scan(files, D[1], D[5])


def test_gated_publish_keeps_previous_on_failure(spark):
    publish = new_work_dir(spark, "test-publish")
    good = catalogue_days(spark).dropDuplicates(["model_id", "snapshot_date"])
    first = jobs.gated_catalog_publish(spark, good, dt.datetime(2026, 9, 11), publish).first()
    assert first["published"] and first["failed_error_checks"] == 0
    root_before = jobs.published_root(spark, publish)
    # A repeated (model, day) key fails the staging uniqueness test.
    bad = good.unionByName(good.limit(1))
    second = jobs.gated_catalog_publish(spark, bad, dt.datetime(2026, 9, 11), publish).first()
    assert not second["published"] and second["failed_error_checks"] > 0
    assert jobs.published_root(spark, publish) == root_before
    assert jobs.read_published(spark, publish, "staging").count() == good.count()


def test_stale_raw_table_stops_refresh(spark):
    with pytest.raises(jobs.StaleRawTable):
        jobs.refresh_catalog_marts(spark, catalogue_days(spark), dt.datetime(2026, 10, 30))


def test_catch_up_runs_in_date_order(spark):
    many = [record(f"p{i}/m") for i in range(60)]
    files = files_rows(spark, [
        ("landing/x-1.json", D[7], envelope(many[:40])),
        ("landing/y-1.json", D[8], envelope(many[:10])),
        ("landing/z-1.json", D[9], envelope(many)),
    ])
    raw_path = new_work_dir(spark, "test-raw")
    seed_raw_table(spark, catalogue_days(spark).dropDuplicates(["model_id", "snapshot_date"]), raw_path)
    out = jobs.catch_up_runs(spark, files, raw_path, new_work_dir(spark, "landing"), new_work_dir(spark, "marts"))
    rows = [(r["snapshot_date"], r["task"], r["status"]) for r in out.collect()]
    assert [r[0] for r in rows] == [D[7]] * 4 + [D[8]] * 4 + [D[9]] * 4
    status = {(d, t): s for d, t, s in rows}
    # Day 8 has too few records: extract fails and the rest is skipped; day 9 still runs.
    assert status[(D[8], "extract")] == "failed" and status[(D[8], "load")] == "skipped"
    assert status[(D[7], "extract")] == "failed"
    assert [status[(D[9], t)] for t in ("extract", "load", "freshness", "build")] == ["success"] * 4
    counts = {r["snapshot_date"]: r["count"] for r in read_raw(spark, raw_path).groupBy("snapshot_date").count().collect()}
    assert counts[D[9]] == 60 and counts[D[8]] == 5


def test_landed_text_is_parsed_once(spark):
    files = files_rows(spark, [("a", D[0], envelope([record("a/m")])), ("b", D[0], "[1]"), ("c", D[0], '{"data": []}')])
    for found in (landing.envelope_records(files), landing.check_required_fields(files), landing.parse_envelopes(files)):
        steps = found._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"parse_?json", steps, re.I)) == 1
    assert [r["model_id"] for r in landing.envelope_records(files).collect()] == ["a/m"]


def test_staged_days_parse_only_what_changed(spark):
    raw, path = catalogue_days(spark), new_work_dir(spark, "raw")
    replace_days(raw, path)
    kept = hist.StagedDays(spark)
    before = set(kept.rows(read_raw(spark, path)).inputFiles())
    replace_days(raw.where(F.col("snapshot_date") == D[1]).limit(1), path)
    kept.changed.add(D[1])
    now = kept.rows(read_raw(spark, path))
    expected = hist.stage_once(spark, read_raw(spark, path))
    assert now.columns == expected.columns
    assert sorted(map(repr, now.collect())) == sorted(map(repr, expected.collect()))
    assert {f.split("snapshot_date=")[1][:10] for f in before - set(now.inputFiles())} == {str(D[1])}
