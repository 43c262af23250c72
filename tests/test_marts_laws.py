"""Laws of the marts that no single statement states."""

from pyspark.sql import functions as F

from snapledger.plans import catalog_queries as q
from snapledger.plans import marts
from tests.compare import data_dir


def test_approx_median_rank_within_tolerance(spark):
    folder = data_dir("odd")
    daily = q._daily(spark, folder)
    exact = {r["provider_day_id"]: r for r in marts.provider_daily_summary(daily).collect()}
    approx = {r["provider_day_id"]: r for r in marts.provider_daily_summary_approx(daily).collect()}
    assert exact.keys() == approx.keys()
    paid = {}
    for r in daily.where(F.col("blended_price_per_1m_tokens") > 0).collect():
        key = f"{r['provider']}|{r['snapshot_date']}"
        paid.setdefault(key, []).append(r["blended_price_per_1m_tokens"])
    for key, e in exact.items():
        a = approx[key]
        for c in e.asDict():
            if c != "median_paid_blended_price":
                assert e[c] == a[c], (key, c)
        values = sorted(paid.get(key, []))
        if not values:
            assert a["median_paid_blended_price"] is None
            continue
        n = len(values)
        target = (n + 1) // 2
        ranks = [i + 1 for i, v in enumerate(values) if v == a["median_paid_blended_price"]]
        assert ranks and min(abs(r - target) for r in ranks) <= n / 1000 + 1


def test_daily_fact_rows_equal_raw_rows(spark):
    folder = data_dir("odd")
    assert q.daily_price_fact(spark, folder).count() == q.raw_table(spark, folder).count()


def test_refresh_counts(spark):
    folder = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in q.refresh_catalog_marts(spark, folder).collect()}
    raw = q.raw_table(spark, folder)
    hist = q._history(spark, folder)
    assert counts["staging"] == counts["daily_prices"] == raw.count()
    assert counts["history"] == hist.count()
    assert counts["price_changes"] == hist.count() - hist.select("model_id").distinct().count()
    assert counts["provider_summary"] == raw.select("snapshot_date", F.substring_index("model_id", "/", 1)).distinct().count()


def test_quality_report_on_clean_build(spark):
    rows = q.quality_report(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 23
    by = {r["check_name"]: r for r in rows}
    assert by["not_null__staging__model_name"]["severity"] == "warn"
    assert by["no_negative_prices__staging__prices"]["status"] == "pass"
    assert by["relationships__daily_prices__model_id"]["status"] == "pass"


def test_lower_median_of_small_and_large_groups(spark):
    from snapledger.operators.ranking import histogram, lower_median, median_by_ranges

    daily = q._daily(spark, data_dir("odd")).where(F.col("blended_price_per_1m_tokens") > 0)
    groups = {}
    for day, provider, price in daily.select("snapshot_date", "provider", "blended_price_per_1m_tokens").collect():
        groups.setdefault((day, provider), []).append(price)
    expected = {key: sorted(prices)[(len(prices) + 1) // 2 - 1] for key, prices in groups.items()}
    got = lower_median(daily, ["snapshot_date", "provider"], "blended_price_per_1m_tokens", "m").collect()
    assert {(r["snapshot_date"], r["provider"]): r["m"] for r in got} == expected
    # One group spread over every partition: the whole table's lower median.
    one = histogram(daily.withColumn("g", F.lit(1)), ["g"], "blended_price_per_1m_tokens")
    values = sorted(r[0] for r in daily.select("blended_price_per_1m_tokens").collect())
    got = median_by_ranges(one, ["g"], "blended_price_per_1m_tokens", "m").collect()
    assert [r["m"] for r in got] == [values[(len(values) + 1) // 2 - 1]]


def test_freshness_thresholds(spark):
    import datetime as dt

    from snapledger.plans.checks import check_freshness

    loaded = dt.datetime(2026, 9, 1, 12, 0, 0, 500000)
    raw = spark.createDataFrame([(dt.date(2026, 9, 1), "a/b", "{}", None, loaded)],
                                "snapshot_date date, model_id string, raw_json string, source_file string, "
                                "loaded_at timestamp")
    def status(seconds):
        r = check_freshness(raw, loaded + dt.timedelta(seconds=seconds)).first()
        return r["age_seconds"], r["status"]
    assert status(2 * 86400) == (172800, "pass")
    assert status(2 * 86400 + 1) == (172801, "warn")
    assert status(4 * 86400 + 1) == (345601, "error")
    assert status(-10) == (-10, "pass")
    assert check_freshness(raw, loaded + dt.timedelta(seconds=10.7)).first()["age_seconds"] == 10
    empty = raw.where("false")
    assert check_freshness(empty, loaded).first()["status"] == "error"
