"""Streaming jobs on small made-up arrivals: late days, restarts, replays."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from snapledger.plans import history as hist
from snapledger.plans import marts
from snapledger.session import new_work_dir
from snapledger.sources import landing
from snapledger.sources.raw_table import read_raw
from snapledger.streaming import history_stream, landing_stream
from tests.rows import D, catalogue_days, envelope, files_rows, raw_rows, record

R = dt.datetime(2026, 9, 20, 9)


def _arrive(df, source, order_key, keys, stamp_from):
    """Write each value of ``order_key`` as its own folder, modification times in list order."""
    for i, k in enumerate(keys):
        df.where(F.col(order_key) == F.lit(k)).coalesce(1).write.parquet(f"{source}/arr={stamp_from + i:04d}")
        for path in glob.glob(f"{source}/arr={stamp_from + i:04d}/*.parquet"):
            os.utime(path, (1_700_000_000 + stamp_from + i,) * 2)


def delivered(raw, number):
    """Rows of whole days as one delivery each."""
    sizes = raw.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("delivery_rows"))
    return raw.join(sizes, "snapshot_date").withColumn("delivery", F.lit(number).cast("bigint"))


def test_history_stream_waits_for_whole_days_and_replaces_resent_ones(spark):
    raw = catalogue_days(spark)
    days = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    split, dropped = days[1], raw.where(F.col("snapshot_date") == days[-2]).agg(F.min("model_id")).first()[0]
    source, state, ckpt = (new_work_dir(spark, n) for n in ("src", "state", "ckpt"))

    def run():
        history_stream.incremental_history(
            spark, f"{source}/*", ckpt, state, files_per_batch=1, with_changes=True).awaitTermination()

    def same(expected_raw):
        expected = hist.model_price_history(hist.resolve_day_rows(spark, expected_raw))
        got = history_stream.history_state(spark, state)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
        feed = history_stream.change_feed_state(spark, state)
        assert sorted(map(tuple, feed.collect())) == sorted(map(tuple, marts.price_change_fact(expected).collect()))

    first = delivered(raw, 1).withColumn("part", F.pmod(F.xxhash64("model_id"), F.lit(2)))
    assert first.where(F.col("snapshot_date") == split).select("part").distinct().count() == 2
    late = (F.col("snapshot_date") == split) & (F.col("part") == 1)
    first.where(~late).drop("part").coalesce(1).write.parquet(f"{source}/a")
    run()
    same(raw.where(F.col("snapshot_date") != split))
    first.where(late).drop("part").coalesce(1).write.parquet(f"{source}/b")
    run()
    same(raw)
    gone = (F.col("snapshot_date") == days[-2]) & (F.col("model_id") == dropped)
    delivered(raw.where((F.col("snapshot_date") == days[-2]) & ~gone), 2).coalesce(1).write.parquet(f"{source}/c")
    run()
    same(raw.where(~gone))


def test_history_stream_late_days_and_restart(spark):
    raw = catalogue_days(spark)
    days = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    early, late = [d for d in days if d not in (D[2], D[6])], [D[6], D[2]]
    source, state, ckpt = (new_work_dir(spark, n) for n in ("src", "state", "ckpt"))
    arrivals = delivered(raw, 1)
    _arrive(arrivals, source, "snapshot_date", early, 0)

    def start():
        q = history_stream.incremental_history(spark, f"{source}/*", ckpt, state, files_per_batch=3,
                                               with_changes=True)
        q.awaitTermination()

    start()
    _arrive(arrivals, source, "snapshot_date", late, 100)
    start()
    start()  # a restart with nothing new changes nothing
    expected = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    got = history_stream.history_state(spark, state)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    feed = history_stream.change_feed_state(spark, state)
    assert sorted(map(tuple, feed.collect())) == sorted(map(tuple, marts.price_change_fact(expected).collect()))


def test_history_stream_rewrites_only_buckets_that_differ(spark):
    models = [f"p/m{i}" for i in range(40)]
    source, state, ckpt = (new_work_dir(spark, n) for n in ("src", "state", "ckpt"))
    cheaper = [record(m, prompt="0.000009") if m == "p/m7" else record(m) for m in models]
    raw = None
    for day, records in ((D[0], [record(m) for m in models]), (D[1], cheaper), (D[2], cheaper)):
        rows = raw_rows(spark, {day: records})
        raw = rows if raw is None else raw.union(rows)
        delivered(rows, 1).coalesce(1).write.parquet(f"{source}/{day}")
        history_stream.incremental_history(spark, f"{source}/*", ckpt, state, with_changes=True).awaitTermination()
    copies = history_stream.bucket_copies(spark, state)
    assert len(copies[0]) > 10 and len(copies[1]) == 1 and 2 not in copies
    expected = hist.model_price_history(hist.resolve_day_rows(spark, raw))
    assert expected.count() == 41
    assert sorted(map(tuple, history_stream.history_state(spark, state).collect())) == sorted(map(tuple, expected.collect()))


def test_quality_stream_updates_a_day(spark):
    many = [record(f"p{i}/m") for i in range(60)]
    files = files_rows(spark, [
        ("landing/a-1.json", D[1], envelope(many)),
        ("landing/a-2.json", D[1], envelope(many[:1])),
    ])
    source, state, ckpt = (new_work_dir(spark, n) for n in ("src", "state", "ckpt"))
    _arrive(files, source, "file_path", ["landing/a-1.json"], 0)
    landing_stream.landing_quality_stream(spark, f"{source}/*", ckpt, state).awaitTermination()
    first = landing_stream.quality_state(spark, state).first()
    assert first["passed"] and first["file_count"] == 1
    _arrive(files, source, "file_path", ["landing/a-2.json"], 10)
    landing_stream.landing_quality_stream(spark, f"{source}/*", ckpt, state).awaitTermination()
    row = landing_stream.quality_state(spark, state).first()
    assert row["file_count"] == 2 and row["duplicate_count"] == 1 and not row["passed"]


def test_newest_arrival_of_a_path_counts(spark):
    versions = [(9, "first/m"), (12, "corrected/m"), (10, "late/m")]  # the last one to be read was landed earlier
    source, state, ckpt, raw = (new_work_dir(spark, n) for n in ("src", "state", "ckpt", "raw"))
    for hour, model in versions:
        file = files_rows(spark, [("landing/a.json", D[0], envelope([record(model)]))])
        file.withColumn("landed_at", F.lit(dt.datetime(2026, 9, 1, hour))).coalesce(1).write.parquet(f"{source}/{hour}")
        landing_stream.incremental_ingest(spark, f"{source}/*", ckpt, state, raw, R).awaitTermination()
        assert [r["model_id"] for r in read_raw(spark, raw).collect()] == ["first/m" if hour == 9 else "corrected/m"]


def test_ingest_parses_each_file_once(spark, monkeypatch):
    parsed, parse = [], landing.parse_envelopes

    def noted(files):
        parsed.extend(r["file_path"] for r in files.select("file_path").collect())
        return parse(files)

    monkeypatch.setattr(landing, "parse_envelopes", noted)
    source, state, ckpt, raw = (new_work_dir(spark, n) for n in ("src", "state", "ckpt", "raw"))
    for name in ("first", "late"):  # the late file makes the day load again with both
        file = files_rows(spark, [(name, D[0], envelope([record(f"{name}/m")]))])
        file.coalesce(1).write.parquet(f"{source}/{name}")
        landing_stream.incremental_ingest(spark, f"{source}/*", ckpt, state, raw, R).awaitTermination()
    assert parsed == ["first", "late"]
    assert {r["model_id"] for r in read_raw(spark, raw).collect()} == {"first/m", "late/m"}
