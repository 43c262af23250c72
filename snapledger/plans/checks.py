"""The catalogue's data tests and the quality report that gates publication.

The suite has 23 tests: unique and not-null keys on every built table,
not-null descriptive columns on staging (two of them only warn), a
referential test from the daily fact to the dimension, accepted change
labels, and no negative cleaned prices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.pricing import CHANGE_TYPES
from snapledger.operators.calendar import loaded_calendar
from snapledger.operators.quality import duplicated_values, null_counts, orphans, unexpected_values
from snapledger.plans.staging import TRACKED_COLUMNS, stage_models

# Staging columns under a not-null test and the test's severity.
STAGING_NOT_NULL = (
    ("model_snapshot_id", "error"),
    ("snapshot_date", "error"),
    ("model_id", "error"),
    ("provider", "error"),
    ("model_name", "warn"),
    ("context_length", "warn"),
)

# Freshness thresholds of the raw table's load time, in seconds.
FRESHNESS_WARN_SECONDS = 2 * 24 * 3600
FRESHNESS_ERROR_SECONDS = 4 * 24 * 3600

# Percentage of a day's models that may be missing on the next loaded date.
SUDDEN_DROP_PCT = 5.0


def check_unique(staged: DataFrame) -> DataFrame:
    return duplicated_values(staged, "model_snapshot_id")


def check_not_null(staged: DataFrame) -> DataFrame:
    counts = null_counts(staged, [c for c, _ in STAGING_NOT_NULL])
    sev = F.create_map(*[x for c, s in STAGING_NOT_NULL for x in (F.lit(c), F.lit(s))])
    with_sev = counts.withColumn("severity", sev[F.col("column_name")])
    status = (
        F.when(F.col("null_rows") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return with_sev.select("column_name", "severity", "null_rows", status.alias("status"))


def check_relationships(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    return orphans(daily, dimension, "model_id")


def check_accepted_values(changes: DataFrame) -> DataFrame:
    return unexpected_values(changes, "change_type", CHANGE_TYPES)


def check_non_negative(staged: DataFrame) -> DataFrame:
    neg = (F.col("input_price_per_1m_tokens") < 0) | (F.col("output_price_per_1m_tokens") < 0)
    return staged.where(F.coalesce(neg, F.lit(False))).select(
        "model_snapshot_id", "input_price_per_1m_tokens", "output_price_per_1m_tokens"
    )


def check_freshness(raw: DataFrame, check_time) -> DataFrame:
    """Age of the newest load time against ``check_time``: pass, warn or error."""
    r = F.lit(check_time).cast("timestamp")
    newest = raw.agg(F.max("loaded_at").alias("max_loaded_at"))
    # Whole seconds elapsed, truncated toward zero (micro-second counts are exact in a double).
    age = ((F.unix_micros(r) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000)).cast("bigint")
    status = (
        F.when(F.col("max_loaded_at").isNull() | (F.col("age_seconds") > FRESHNESS_ERROR_SECONDS),
               F.lit("error"))
        .when(F.col("age_seconds") > FRESHNESS_WARN_SECONDS, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select("max_loaded_at", age.alias("age_seconds")).select(
        "max_loaded_at", "age_seconds", status.alias("status"))


def check_sudden_drop(raw: DataFrame, threshold_pct: float = SUDDEN_DROP_PCT) -> DataFrame:
    """Share of each loaded date's models that are missing on the next one; too many point to a cut-short fetch.

    Each row speaks for its own date and for the next loaded one, where its model is expected, so that one
    grouping by model and date tells who is missing.
    """
    cal = loaded_calendar(raw)
    dated = raw.select("model_id", "snapshot_date").join(cal, F.col("snapshot_date") == F.col("loaded_date"))
    said = F.array(F.struct(F.col("snapshot_date").alias("day"), F.lit(False).alias("expected")),
                   F.struct(F.col("next_loaded_date").alias("day"), F.lit(True).alias("expected")))
    by_model = dated.select("model_id", F.inline(said)).where("day is not null").groupBy("model_id", "day").agg(
        F.bool_or("expected").alias("expected"), F.bool_or(~F.col("expected")).alias("listed"))
    by_day = by_model.where("expected").groupBy("day").agg(
        F.count(F.lit(1)).alias("previous_count"), F.count_if(~F.col("listed")).alias("missing_count"))
    share = (100 * F.col("missing_count") / F.col("previous_count")).cast("double")
    return by_day.join(cal, F.col("day") == F.col("loaded_date")).select(
        F.col("day").alias("snapshot_date"), F.col("prev_loaded_date").alias("previous_date"), "previous_count",
        "missing_count", share.alias("missing_pct"), (share <= threshold_pct).alias("passed"))


def _row(check: str, table: str, column: str, severity: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(f"{check}__{table}__{column}").alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Run the 23 tests over built tables; one row per test with failures and status.

    ``tables`` maps staging, latest, dimension, daily_prices, price_changes and
    provider_summary to DataFrames.  Each table is read by one aggregation
    for its not-null counts; uniqueness and the other tests add one each.
    """
    keys = {
        "staging": "model_snapshot_id", "latest": "model_id", "dimension": "model_id",
        "daily_prices": "model_snapshot_id", "price_changes": "price_change_id",
        "provider_summary": "provider_day_id",
    }
    not_null = {
        "staging": [(c, s) for c, s in STAGING_NOT_NULL if c != "model_snapshot_id"],
        "dimension": [("provider", "error"), ("is_active", "error")],
        "daily_prices": [("model_id", "error")],
    }
    rows: list[DataFrame] = []
    for table, key in keys.items():
        df = tables[table]
        rows.append(_row("unique", table, key, "error", _count(duplicated_values(df, key))))
        cols = [(key, "error")] + not_null.get(table, [])
        counts = null_counts(df, [c for c, _ in cols])
        for c, sev in cols:
            one = counts.where(F.col("column_name") == c).select(F.col("null_rows").alias("failures"))
            rows.append(_row("not_null", table, c, sev, one))
    rows.append(_row("relationships", "daily_prices", "model_id", "error",
                     orphans(tables["daily_prices"], tables["dimension"], "model_id")
                     .agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("failures"))))
    rows.append(_row("accepted_values", "price_changes", "change_type", "error",
                     check_accepted_values(tables["price_changes"])
                     .agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures"))))
    rows.append(_row("no_negative_prices", "staging", "prices", "error",
                     _count(check_non_negative(tables["staging"]))))
    report = reduce(DataFrame.unionByName, rows)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return report.withColumn("status", status)


def reconcile_raw_with_landing(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Models whose landed records and raw rows differ, per day that has a landed file.

    ``landed`` holds the landed records in the raw table's columns; ``raw`` the raw rows of the landed days.
    Only prices and limits are compared, as sets, so repeats, file order and JSON layout don't matter.
    """
    values = ["snapshot_date", "model_id", *TRACKED_COLUMNS]
    sides = (
        stage_models(landed.where("model_id is not null")).select(*values, F.lit(True).alias("in_landing"), F.lit(False).alias("in_raw"))
        .unionByName(stage_models(raw).select(*values, F.lit(False).alias("in_landing"), F.lit(True).alias("in_raw")))
    )
    each = sides.groupBy(*values).agg(F.max("in_landing").alias("in_landing"), F.max("in_raw").alias("in_raw"))
    both = each.groupBy("snapshot_date", "model_id").agg(
        F.max("in_landing").alias("landed"), F.max("in_raw").alias("loaded"),
        F.bool_and(F.col("in_landing") & F.col("in_raw")).alias("equal"))
    difference = (F.when(~F.col("loaded"), "not_in_raw").when(~F.col("landed"), "not_in_landing")
                  .when(~F.col("equal"), "values_differ"))
    return both.select("snapshot_date", "model_id", difference.alias("difference")).where("difference is not null")
