"""Star-schema marts of the catalogue.

* latest view: the catalogue as listed on the newest loaded day
* model dimension: every model ever seen with its latest attributes
* daily price fact: prices, limits, flags and blended price per model-day
* price change fact: one row per history version after a model's first
* provider-day summary: counts, median and cheapest paid model

Functions over the latest state take ``day_rows``, one staging row per
(model, day) with repeats resolved (``history.resolve_day_rows``); the daily
fact takes staging itself, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions import blended_price, change_type, composite_key, percent_change
from snapledger.functions.pricing import PRICE_TYPE
from snapledger.operators.dedup import best_row_per_key
from snapledger.operators.ranking import lower_median, smallest_by
from snapledger.plans.staging import STAGING_COLUMNS

LATEST_COLUMNS = (
    "model_id", "provider", "model_name", "snapshot_date", "context_length",
    "max_completion_tokens", "input_price_per_1m_tokens", "output_price_per_1m_tokens",
    "is_variable_pricing", "is_free",
)
DIMENSION_COLUMNS = (
    "model_id", "provider", "model_name", "model_created_at", "knowledge_cutoff",
    "context_length", "max_completion_tokens", "modality", "tokenizer", "is_moderated",
    "input_price_per_1m_tokens", "output_price_per_1m_tokens", "is_variable_pricing",
    "is_free", "first_seen_date", "last_seen_date", "is_active", "price_version_count",
)
DAILY_COLUMNS = (
    "model_snapshot_id", "snapshot_date", "model_id", "provider", "context_length",
    "max_completion_tokens", "input_price_per_1m_tokens", "output_price_per_1m_tokens",
    "is_variable_pricing", "is_free", "blended_price_per_1m_tokens",
)
CHANGE_COLUMNS = (
    "price_change_id", "model_id", "provider", "model_name", "changed_on", "version_number",
    "old_input_price", "new_input_price", "input_price_change_pct", "old_output_price",
    "new_output_price", "output_price_change_pct", "old_context_length", "new_context_length",
    "change_type", "is_current_version",
)
SUMMARY_COLUMNS = (
    "provider_day_id", "snapshot_date", "provider", "model_count", "free_model_count",
    "max_context_length", "median_paid_blended_price", "cheapest_paid_model_id",
    "cheapest_paid_blended_price",
)


def newest_date(df: DataFrame):
    """The largest snapshot_date as a scalar subquery column."""
    return df.select(F.max("snapshot_date")).scalar()


def latest_models(day_rows: DataFrame) -> DataFrame:
    """Each model as listed on the newest loaded day; models absent that day are left out."""
    return day_rows.where(F.col("snapshot_date") == newest_date(day_rows)).select(*LATEST_COLUMNS)


def latest_row_per_key(day_rows: DataFrame) -> DataFrame:
    """Each model's own newest staging row, also for delisted models."""
    return best_row_per_key(day_rows, ["model_id"], F.col("snapshot_date"), STAGING_COLUMNS).select(
        *STAGING_COLUMNS
    )


def first_last_seen(raw: DataFrame) -> DataFrame:
    """Earliest and latest snapshot day and number of listed days per model."""
    return raw.groupBy("model_id").agg(
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count_distinct("snapshot_date").alias("days_listed"),
    )


def model_dimension(day_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Every model ever seen: latest attributes, first and last seen, activity, version count.

    The latest row and the seen dates come from one aggregation per model;
    version counts are aggregated before they are joined.
    """
    attrs = [c for c in DIMENSION_COLUMNS[1:14]]
    per_model = day_rows.groupBy("model_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in attrs]), F.col("snapshot_date")).alias("_latest"),
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
    )
    versions = history.groupBy(F.col("model_id").alias("_id")).agg(F.count(F.lit(1)).alias("price_version_count"))
    newest = newest_date(day_rows)
    dim = per_model.join(versions, F.col("model_id").eqNullSafe(F.col("_id")), "left").select(
        "model_id",
        *[F.col(f"_latest.{c}").alias(c) for c in attrs],
        "first_seen_date",
        "last_seen_date",
        (F.col("last_seen_date") == newest).alias("is_active"),
        F.coalesce(F.col("price_version_count"), F.lit(0)).cast("bigint").alias("price_version_count"),
    )
    return dim


def daily_price_fact(staged: DataFrame) -> DataFrame:
    """Each staging row with its 3:1 blended price; absent days are not filled in."""
    blended = blended_price(F.col("input_price_per_1m_tokens"), F.col("output_price_per_1m_tokens"))
    return staged.select(*DAILY_COLUMNS[:-1], blended.alias("blended_price_per_1m_tokens"))


def provider_counts(daily: DataFrame) -> DataFrame:
    """Models, free models and largest context per provider and day."""
    return daily.groupBy("snapshot_date", "provider").agg(
        F.count(F.lit(1)).alias("model_count"),
        F.count_if("is_free").cast("bigint").alias("free_model_count"),
        F.max("context_length").alias("max_context_length"),
    )


def _paid(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("blended_price_per_1m_tokens") > 0)


def cheapest_paid_model(daily: DataFrame) -> DataFrame:
    """Each provider-day's cheapest paid model; the smaller model id wins ties."""
    best = smallest_by(
        _paid(daily), ["snapshot_date", "provider"],
        ["blended_price_per_1m_tokens", "model_id"], ["model_id", "blended_price_per_1m_tokens"],
    )
    return best.select(
        "snapshot_date", "provider",
        F.col("model_id").alias("cheapest_paid_model_id"),
        F.col("blended_price_per_1m_tokens").alias("cheapest_paid_blended_price"),
    )


def _summary(daily: DataFrame, median: DataFrame | None, approx: bool) -> DataFrame:
    blended = F.col("blended_price_per_1m_tokens")
    paid = F.when(blended > 0, blended)
    aggs = [
        F.count(F.lit(1)).alias("model_count"),
        F.count_if("is_free").cast("bigint").alias("free_model_count"),
        F.max("context_length").alias("max_context_length"),
        F.min_by(F.struct(F.col("model_id").alias("id"), paid.alias("price")),
                 F.struct(paid.isNull(), paid, F.col("model_id"))).alias("_cheapest"),
    ]
    if approx:
        aggs.append(F.percentile_approx(paid, 0.5, 10000).cast(PRICE_TYPE)
                    .alias("median_paid_blended_price"))
    counts = daily.groupBy("snapshot_date", "provider").agg(*aggs)
    if median is not None:
        counts = counts.join(median, ["snapshot_date", "provider"], "left")
    has_paid = F.col("_cheapest.price").isNotNull()
    return counts.select(
        composite_key(F.col("provider"), F.col("snapshot_date")).alias("provider_day_id"),
        "snapshot_date", "provider", "model_count", "free_model_count", "max_context_length",
        F.col("median_paid_blended_price").cast(PRICE_TYPE).alias("median_paid_blended_price"),
        F.when(has_paid, F.col("_cheapest.id")).alias("cheapest_paid_model_id"),
        F.col("_cheapest.price").cast(PRICE_TYPE).alias("cheapest_paid_blended_price"),
    )


def provider_daily_summary(daily: DataFrame) -> DataFrame:
    """Provider-day summary with the exact lower median of paid blended prices."""
    median = lower_median(
        _paid(daily), ["snapshot_date", "provider"], "blended_price_per_1m_tokens",
        "median_paid_blended_price",
    )
    return _summary(daily, median, approx=False)


def provider_daily_summary_approx(daily: DataFrame) -> DataFrame:
    """Provider-day summary with an approximate median (one aggregation, any group size)."""
    return _summary(daily, None, approx=True)


def price_change_fact(history: DataFrame) -> DataFrame:
    """One row per version after a model's first: old and new values, changes, a label."""
    w = Window.partitionBy("model_id").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in (
        "input_price_per_1m_tokens", "output_price_per_1m_tokens", "context_length",
        "is_variable_pricing")}
    v = history.select(
        "model_id", "provider", "model_name", "valid_to",
        F.col("snapshot_date").alias("changed_on"),
        F.row_number().over(w).cast("bigint").alias("version_number"),
        prev["input_price_per_1m_tokens"].alias("old_input_price"),
        F.col("input_price_per_1m_tokens").alias("new_input_price"),
        prev["output_price_per_1m_tokens"].alias("old_output_price"),
        F.col("output_price_per_1m_tokens").alias("new_output_price"),
        prev["context_length"].alias("old_context_length"),
        F.col("context_length").alias("new_context_length"),
        prev["is_variable_pricing"].alias("_old_var"),
        F.col("is_variable_pricing").alias("_new_var"),
    ).where(F.col("version_number") > 1)
    return change_rows(v)


def change_rows(v: DataFrame) -> DataFrame:
    """Rows of the price change fact from versions that carry the old values of the one before."""
    in_diff = F.coalesce(F.col("new_input_price") - F.col("old_input_price"), F.lit(0))
    out_diff = F.coalesce(F.col("new_output_price") - F.col("old_output_price"), F.lit(0))
    return v.select(
        composite_key(F.col("model_id"), F.col("version_number")).alias("price_change_id"),
        "model_id", "provider", "model_name", "changed_on", "version_number",
        "old_input_price", "new_input_price",
        percent_change(F.col("old_input_price"), F.col("new_input_price")).alias("input_price_change_pct"),
        "old_output_price", "new_output_price",
        percent_change(F.col("old_output_price"), F.col("new_output_price"))
        .alias("output_price_change_pct"),
        "old_context_length", "new_context_length",
        change_type(in_diff, out_diff, F.col("_old_var"), F.col("_new_var")).alias("change_type"),
        F.col("valid_to").isNull().alias("is_current_version"),
    )


def star_join_daily(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily fact rows with the dimension's descriptive attributes (latest name)."""
    dim = dimension.select(
        "model_id", "model_name", "modality", "tokenizer", "is_moderated", "first_seen_date", "is_active"
    )
    return daily.join(dim, "model_id", "inner").select(
        *DAILY_COLUMNS, "model_name", "modality", "tokenizer", "is_moderated", "first_seen_date",
        "is_active",
    )


def star_join_changes(changes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Change rows with the model's current state from the dimension."""
    dim = dimension.select(
        "model_id", F.col("model_name").alias("current_model_name"), "is_active",
        F.col("input_price_per_1m_tokens").alias("current_input_price"), "price_version_count",
    )
    return changes.join(dim, "model_id", "inner").select(
        "price_change_id", "model_id", "changed_on", "change_type", "new_input_price",
        "current_model_name", "is_active", "current_input_price", "price_version_count",
    )
