"""Laws of the Type 2 history on a small catalogue with known events."""

import datetime as dt

from pyspark.sql import functions as F

from snapledger.plans import history as hist
from snapledger.plans import marts, reports
from tests.rows import D, catalogue_days, raw_rows, record


def _versions(df):
    return sorted((r["model_id"], r["valid_from"], r["valid_to"]) for r in df.collect())


def test_rebuild_known_intervals(spark):
    raw = catalogue_days(spark)
    h = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    got = _versions(h)
    # a/m: price change on day 2, context change on day 6; day 8's later load wins
    # (price 0.9), and day 9 returns to 0.8, which opens another version.
    assert ("a/m", D[0], D[2]) in got and ("a/m", D[2], D[6]) in got
    assert ("a/m", D[6], D[8]) in got and ("a/m", D[8], D[9]) in got and ("a/m", D[9], None) in got
    # b/m: delisted on day 5 (day 4 was not loaded, so it closes nothing), relisted on day 7.
    assert ("b/m", D[0], D[5]) in got and ("b/m", D[7], None) in got
    # a rename alone opens no version; NULL prices equal NULL prices.
    assert [v for v in got if v[0] == "e/m"] == [("e/m", D[0], None)]
    assert [v for v in got if v[0] == "d/m"] == [("d/m", D[0], None)]
    names = {r["model_name"] for r in h.where("model_id = 'e/m'").collect()}
    assert names == {"old"}


def test_fold_equals_rebuild(spark):
    raw = catalogue_days(spark)
    rebuilt = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    folded = hist.history_daily_fold(spark, raw)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_apply_is_idempotent_and_matches_rebuild(spark):
    raw = catalogue_days(spark)
    last = D[9]
    start = hist.model_price_history(hist.resolve_day_rows(spark, raw.where(F.col("snapshot_date") < last)))
    once = hist.write_history(spark, hist.apply_daily_snapshot(spark, start, raw, last))
    twice = hist.apply_daily_snapshot(spark, once, raw, last)
    full = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, full.collect()))


def test_intervals_never_overlap(spark):
    raw = catalogue_days(spark)
    h = hist.model_price_history(hist.resolve_day_rows(spark, raw)).collect()
    by_model = {}
    for r in h:
        by_model.setdefault(r["model_id"], []).append((r["valid_from"], r["valid_to"]))
    for spans in by_model.values():
        spans.sort()
        for (a0, a1), (b0, _) in zip(spans, spans[1:]):
            assert a1 is not None and a1 <= b0


def test_change_rows_equal_versions_minus_models(spark):
    raw = catalogue_days(spark)
    h = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    changes = marts.price_change_fact(h)
    assert changes.count() == h.count() - h.select("model_id").distinct().count()
    types = {r["price_change_id"]: r["change_type"] for r in changes.collect()}
    assert types["a/m|2"] == "price_cut"
    assert types["a/m|3"] == "limits_change"
    assert types["b/m|2"] == "limits_change"


def test_as_of_on_loaded_day_equals_daily_fact(spark):
    raw = catalogue_days(spark)
    rows_all = hist.resolve_day_rows(spark, raw)
    h = hist.model_price_history(rows_all)
    day = D[6]
    cat = {r["model_id"]: r["input_price_per_1m_tokens"] for r in reports.catalog_as_of_date(h, day).collect()}
    rows = rows_all.where(F.col("snapshot_date") == day).collect()
    assert cat == {r["model_id"]: r["input_price_per_1m_tokens"] for r in rows}
    # A day without a load keeps the previous loaded day's versions.
    skipped = {r["model_id"] for r in reports.catalog_as_of_date(h, D[4]).collect()}
    assert skipped == {r["model_id"] for r in reports.catalog_as_of_date(h, D[3]).collect()}


def test_price_as_of_lookups(spark):
    raw = catalogue_days(spark)
    h = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    lookups = spark.createDataFrame([
        (1, "a/m", D[3], dt.datetime(2026, 9, 20)), (1, "a/m", D[3], dt.datetime(2026, 9, 20)),
        (2, "b/m", D[6], dt.datetime(2026, 9, 20)), (3, "A/M", D[3], dt.datetime(2026, 9, 20)),
        (4, None, D[3], dt.datetime(2026, 9, 20)), (5, "a/m", None, dt.datetime(2026, 9, 20)),
        (6, "a/m", dt.date(2030, 1, 1), dt.datetime(2026, 9, 20)),
        (7, "c/m", D[0], dt.datetime(2026, 9, 20)),
    ], "lookup_id bigint, model_id string, as_of_date date, requested_at timestamp")
    got = {r["lookup_id"]: r for r in reports.price_as_of(lookups, h).collect()}
    assert len(got) == 7
    assert got[1]["found"] and got[1]["version_valid_from"] == D[2]
    assert not got[2]["found"] and not got[3]["found"] and not got[4]["found"] and not got[5]["found"]
    assert got[6]["found"] and got[6]["version_valid_from"] == D[9]
    assert not got[7]["found"]


def test_spells(spark):
    raw = catalogue_days(spark)
    gone = {(r["model_id"], r["last_listed_date"], r["removed_on"], r["relisted"])
            for r in reports.delisted_models(raw).collect()}
    assert gone == {("b/m", D[3], D[5], True)}
    back = [(r["model_id"], r["gap_start"], r["returned_on"], r["missed_loaded_days"])
            for r in reports.relisted_models(raw).collect()]
    assert back == [("b/m", D[5], D[7], 2)]
    missing = [r["missing_date"] for r in reports.missing_load_days(raw).collect()]
    assert missing == [D[4]]


def test_repeats_resolved_by_load_time_then_text(spark):
    late = dt.datetime(2026, 9, 1, 18)
    same = dt.datetime(2026, 9, 1, 13)
    days = {D[0]: [
        (record("a/m", prompt="0.000001"), same), (record("a/m", prompt="0.000003"), late),
        (record("b/m", prompt="0.000001"), same), (record("b/m", prompt="0.000009"), same),
        (record("c/m", prompt="0.000002"), None), (record("c/m", prompt="0.000001"), same),
        (record("d/m", prompt="0.000004"), None), (record("d/m", prompt="0.000005"), None),
        (record("e/m", prompt="0.000006"), same), (record("e/m", prompt="0.000006"), same),
    ]}
    rows = {r["model_id"]: r["input_price_per_1m_tokens"]
            for r in hist.resolve_day_rows(spark, raw_rows(spark, days)).collect()}
    # a: later load wins; b: same load time, the greater text ("...9" > "...1") wins;
    # c: a NULL load time is oldest; d: both NULL, greater text wins; e: exact copies.
    assert {k: float(v) for k, v in rows.items()} == {"a/m": 3.0, "b/m": 9.0, "c/m": 1.0, "d/m": 5.0, "e/m": 6.0}


def test_model_lifecycle_summary(spark):
    raw = catalogue_days(spark)
    h = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    got = {r["model_id"]: r for r in reports.model_lifecycle_summary(raw, h).collect()}
    assert got["b/m"]["listing_spells"] == 2 and got["b/m"]["days_listed"] == 7
    assert got["b/m"]["price_versions"] == 2 and got["b/m"]["is_active"]
    assert got["a/m"]["price_versions"] == 5 and float(got["a/m"]["min_input_price"]) == 0.8
    assert float(got["a/m"]["max_input_price"]) == 1.0
    assert got["d/m"]["min_input_price"] is None and got["c/m"]["first_seen_date"] == D[5]
