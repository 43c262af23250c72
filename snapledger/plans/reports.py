"""Reports over the marts: what a dashboard or an analyst asks of the catalogue.

Current-catalogue reports read active dimension rows; change reports read the
price change fact; time series read the daily fact.  Limits appear only where
the report is a top-k by definition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.pricing import blended_price
from snapledger.operators.calendar import loaded_calendar
from snapledger.operators.dedup import first_row_per_key
from snapledger.operators.ranking import lower_median
from snapledger.operators.scd2 import version_at
from snapledger.plans.history import HISTORY_COLUMNS
from snapledger.plans.staging import TRACKED_COLUMNS


def active(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("is_active"))


def pricing_class() -> Column:
    """variable, free, paid (some price known) or unknown; the first match wins."""
    return (
        F.when(F.col("is_variable_pricing"), F.lit("variable"))
        .when(F.col("is_free"), F.lit("free"))
        .when(F.col("input_price_per_1m_tokens").isNotNull()
              | F.col("output_price_per_1m_tokens").isNotNull(), F.lit("paid"))
        .otherwise(F.lit("unknown"))
    )


def context_tier() -> Column:
    """Context window tier with inclusive lower bounds; NULL is 'unknown'."""
    c = F.col("context_length")
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(c >= 1_000_000, F.lit("1M+"))
        .when(c >= 200_000, F.lit("200K+"))
        .when(c >= 32_000, F.lit("32K+"))
        .otherwise(F.lit("under_32K"))
    )


def market_kpis(dimension: DataFrame) -> DataFrame:
    """Models listed, free models, providers, paid models and their median input price."""
    act = active(dimension).withColumn("_g", F.lit(1))
    price = F.col("input_price_per_1m_tokens")
    counts = act.groupBy("_g").agg(
        F.count(F.lit(1)).alias("models_listed"),
        F.count_if("is_free").cast("bigint").alias("free_models"),
        F.count_distinct("provider").alias("providers"),
        F.count_if(price > 0).cast("bigint").alias("paid_models"),
    )
    median = lower_median(act.where(price > 0), ["_g"], "input_price_per_1m_tokens",
                          "median_paid_input_price")
    return counts.join(median, "_g", "left").select(
        "models_listed", "free_models", "providers", "paid_models",
        F.col("median_paid_input_price").cast("decimal(18,6)").alias("median_paid_input_price"),
    )


def _share_of_total(df: DataFrame, count_col: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def pricing_mix(dimension: DataFrame) -> DataFrame:
    """Active models per pricing class with shares."""
    counts = active(dimension).groupBy(pricing_class().alias("pricing_class")).agg(
        F.count(F.lit(1)).alias("model_count")
    )
    return counts.select("pricing_class", "model_count",
                         _share_of_total(counts, "model_count").cast("double").alias("share"))


def provider_share(dimension: DataFrame) -> DataFrame:
    """Active models and free models per provider, ranked largest first."""
    counts = active(dimension).groupBy("provider").agg(
        F.count(F.lit(1)).alias("model_count"),
        F.count_if("is_free").cast("bigint").alias("free_model_count"),
    )
    rank = Window.orderBy(F.col("model_count").desc(), F.col("provider").asc_nulls_last())
    return counts.select(
        F.row_number().over(rank).alias("position"), "provider", "model_count", "free_model_count",
        _share_of_total(counts, "model_count").cast("double").alias("share"),
    )


def context_tiers(dimension: DataFrame) -> DataFrame:
    """Active models per context tier."""
    return active(dimension).groupBy(context_tier().alias("context_tier")).agg(
        F.count(F.lit(1)).alias("model_count")
    )


def catalog_filter(dimension: DataFrame, providers: Iterable[str] | None = None,
                   pricing_classes: Iterable[str] | None = None,
                   tiers: Iterable[str] | None = None, search: str | None = None) -> DataFrame:
    """Active models meeting every given filter; the search ignores letter case."""
    df = active(dimension).select(
        "model_id", "provider", "model_name", pricing_class().alias("pricing_class"),
        context_tier().alias("context_tier"), "input_price_per_1m_tokens", "output_price_per_1m_tokens",
    )
    if providers is not None:
        df = df.where(F.col("provider").isin(list(providers)))
    if pricing_classes is not None:
        df = df.where(F.col("pricing_class").isin(list(pricing_classes)))
    if tiers is not None:
        df = df.where(F.col("context_tier").isin(list(tiers)))
    if search is not None:
        s = F.lit(search.lower())
        hit = F.lower(F.col("model_id")).contains(s) | F.coalesce(
            F.lower(F.col("model_name")).contains(s), F.lit(False))
        df = df.where(hit)
    return df


def _top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own k best rows and only those meet in the final step.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def latest_price_moves(changes: DataFrame, k: int = 20) -> DataFrame:
    """The k most recent price cuts and increases, newest first."""
    moves = changes.where(F.col("change_type").isin("price_cut", "price_increase"))
    top = _top_k(moves, [F.col("changed_on").desc(), F.col("price_change_id").asc()], k)
    return top.select(
        F.col("position").cast("int"), "price_change_id", "model_id", "model_name", "changed_on",
        "change_type", "old_input_price", "new_input_price", "old_output_price", "new_output_price",
        "input_price_change_pct", "output_price_change_pct",
    )


def cheaper_this_week(changes: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Price cuts dated in (as_of - days, as_of]."""
    a = F.lit(as_of).cast("date")
    cuts = changes.where(
        (F.col("change_type") == "price_cut")
        & (F.col("changed_on") > F.date_sub(a, days))
        & (F.col("changed_on") <= a)
    )
    return cuts.select(
        "price_change_id", "model_id", "provider", "model_name", "changed_on", "old_input_price",
        "new_input_price", "old_output_price", "new_output_price", "input_price_change_pct",
        "output_price_change_pct",
    )


def biggest_moves(changes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest rises and k largest falls of input price, by percentage."""
    known = changes.where(F.col("input_price_change_pct").isNotNull())
    pct, pid = F.col("input_price_change_pct"), F.col("price_change_id")
    rise = _top_k(known, [pct.desc(), pid.asc()], k).withColumn("direction", F.lit("rise"))
    fall = _top_k(known, [pct.asc(), pid.asc()], k).withColumn("direction", F.lit("fall"))
    cols = ["direction", F.col("position").cast("int").alias("position"), "price_change_id", "model_id",
            "changed_on", "old_input_price", "new_input_price", "input_price_change_pct"]
    return rise.select(*cols).unionByName(fall.select(*cols))


def price_series(daily: DataFrame, first_day, last_day, providers: Iterable[str] | None = None,
                 model_ids: Iterable[str] | None = None) -> DataFrame:
    """Daily prices for a date range, optionally for chosen providers or models."""
    df = daily.where(F.col("snapshot_date").between(F.lit(first_day).cast("date"),
                                                     F.lit(last_day).cast("date")))
    if providers is not None:
        df = df.where(F.col("provider").isin(list(providers)))
    if model_ids is not None:
        df = df.where(F.col("model_id").isin(list(model_ids)))
    return df.select("snapshot_date", "model_id", "provider", "input_price_per_1m_tokens",
                     "output_price_per_1m_tokens", "blended_price_per_1m_tokens")


def moves_above_threshold(changes: DataFrame, threshold: float = 50) -> DataFrame:
    """Changes whose input or output price moved by more than ``threshold`` percent."""
    t = F.lit(threshold)
    big = (F.abs(F.col("input_price_change_pct")) > t) | (F.abs(F.col("output_price_change_pct")) > t)
    return changes.where(F.coalesce(big, F.lit(False))).select(
        "price_change_id", "model_id", "provider", "changed_on", "change_type",
        "input_price_change_pct", "output_price_change_pct",
    )


def change_type_counts(changes: DataFrame) -> DataFrame:
    """Price changes per month, provider and change type."""
    return changes.groupBy(
        F.trunc("changed_on", "month").alias("month"), "provider", "change_type"
    ).agg(F.count(F.lit(1)).alias("change_count"))


def price_as_of(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Answer each distinct lookup with the model's version valid on its date.

    Copies of a lookup share its id, so deduplicating on the id is exact.
    """
    probes = lookups.dropDuplicates(["lookup_id"]).select("lookup_id", "model_id", "as_of_date")
    cols = ["valid_from", "valid_to", "input_price_per_1m_tokens", "output_price_per_1m_tokens",
            "is_variable_pricing", "is_free"]
    j = version_at(history, probes, "model_id", "as_of_date", cols)
    found = F.col("v_valid_from").isNotNull()
    return j.select(
        "lookup_id", "model_id", "as_of_date", found.alias("found"),
        F.col("v_valid_from").alias("version_valid_from"),
        F.col("v_input_price_per_1m_tokens").alias("input_price_per_1m_tokens"),
        F.col("v_output_price_per_1m_tokens").alias("output_price_per_1m_tokens"),
        F.col("v_is_variable_pricing").alias("is_variable_pricing"),
        F.col("v_is_free").alias("is_free"),
    )


def catalog_as_of_date(history: DataFrame, day) -> DataFrame:
    """Every model's version valid on ``day``."""
    t = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(valid).select(*HISTORY_COLUMNS)


def snapshot_day_diff(day_rows: DataFrame, first_day, second_day) -> DataFrame:
    """Models added, removed or changed in tracked values between two loaded days.

    ``day_rows`` has one row per (model_id, snapshot_date).
    """
    cols = ["input_price_per_1m_tokens", "output_price_per_1m_tokens", "context_length"]
    old = day_rows.where(F.col("snapshot_date") == F.lit(first_day).cast("date")).select(
        "model_id", *[F.col(c).alias(f"_o_{c}") for c in TRACKED_COLUMNS])
    new = day_rows.where(F.col("snapshot_date") == F.lit(second_day).cast("date")).select(
        F.col("model_id").alias("_n_id"), *[F.col(c).alias(f"_n_{c}") for c in TRACKED_COLUMNS])
    j = old.join(new, F.col("model_id") == F.col("_n_id"), "full_outer")
    same = F.lit(True)
    for c in TRACKED_COLUMNS:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    has_old, has_new = F.col("model_id").isNotNull(), F.col("_n_id").isNotNull()
    diff = F.when(~has_old, F.lit("added")).when(~has_new, F.lit("removed")).otherwise(F.lit("changed"))
    return j.where(~(has_old & has_new & same)).select(
        F.coalesce("model_id", "_n_id").alias("model_id"),
        diff.alias("diff"),
        F.col("_o_input_price_per_1m_tokens").alias("old_input_price"),
        F.col("_n_input_price_per_1m_tokens").alias("new_input_price"),
        F.col("_o_output_price_per_1m_tokens").alias("old_output_price"),
        F.col("_n_output_price_per_1m_tokens").alias("new_output_price"),
        F.col("_o_context_length").alias("old_context_length"),
        F.col("_n_context_length").alias("new_context_length"),
    )


def _listed_days(raw: DataFrame) -> DataFrame:
    """Distinct (model_id, snapshot_date) with the loaded-date ordinal of the day."""
    cal = loaded_calendar(raw)
    days = raw.select("model_id", "snapshot_date").distinct()
    return days.join(cal.select(F.col("loaded_date").alias("snapshot_date"), "loaded_ordinal"),
                     "snapshot_date")


def _spells(raw: DataFrame) -> DataFrame:
    """Listing spells: maximal runs of consecutive loaded dates with a row.

    Within a model, days of one spell share ``ordinal - row_number``.
    """
    listed = _listed_days(raw)
    w = Window.partitionBy("model_id").orderBy("snapshot_date")
    island = F.col("loaded_ordinal") - F.row_number().over(w)
    spells = listed.withColumn("_island", island).groupBy("model_id", "_island").agg(
        F.min("snapshot_date").alias("spell_start"), F.max("snapshot_date").alias("spell_end"),
        F.min("loaded_ordinal").alias("start_ordinal"), F.max("loaded_ordinal").alias("end_ordinal"),
    )
    return spells


def delisted_models(raw: DataFrame) -> DataFrame:
    """Each listing spell that ended before the newest loaded date."""
    cal = loaded_calendar(raw)
    spells = _spells(raw)
    w = Window.partitionBy("model_id").orderBy("spell_start")
    with_next = spells.withColumn("_next_start", F.lead("spell_start").over(w))
    nxt = cal.select(F.col("loaded_date").alias("spell_end"), F.col("next_loaded_date").alias("removed_on"))
    return with_next.join(nxt, "spell_end").where(F.col("removed_on").isNotNull()).select(
        "model_id", F.col("spell_end").alias("last_listed_date"), "removed_on",
        F.col("_next_start").isNotNull().alias("relisted"),
    )


def relisted_models(raw: DataFrame) -> DataFrame:
    """Each return of a model after one or more missed loaded dates."""
    cal = loaded_calendar(raw)
    listed = _listed_days(raw)
    w = Window.partitionBy("model_id").orderBy("snapshot_date")
    prev = listed.select(
        "model_id", "snapshot_date", "loaded_ordinal",
        F.lag("snapshot_date").over(w).alias("_prev_date"),
        F.lag("loaded_ordinal").over(w).alias("_prev_ord"),
    ).where(F.col("_prev_ord").isNotNull() & (F.col("loaded_ordinal") - F.col("_prev_ord") > 1))
    gap = cal.select(F.col("loaded_date").alias("_prev_date"), F.col("next_loaded_date").alias("gap_start"))
    return prev.join(gap, "_prev_date").select(
        "model_id", "gap_start", F.col("snapshot_date").alias("returned_on"),
        (F.col("loaded_ordinal") - F.col("_prev_ord") - 1).cast("bigint").alias("missed_loaded_days"),
    )


def new_model_launches(day_rows: DataFrame, first_day, last_day) -> DataFrame:
    """Models first seen in [first_day, last_day], after the table's first loaded day."""
    firsts = first_row_per_key(
        day_rows, ["model_id"], F.col("snapshot_date"),
        ["snapshot_date", "provider", "model_name", "input_price_per_1m_tokens",
         "output_price_per_1m_tokens"],
    )
    start = day_rows.select(F.min("snapshot_date")).scalar()
    a, b = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    return firsts.where(F.col("snapshot_date").between(a, b) & (F.col("snapshot_date") > start)).select(
        "model_id", F.col("snapshot_date").alias("first_seen_date"), "provider", "model_name",
        "input_price_per_1m_tokens", "output_price_per_1m_tokens",
    )


def missing_load_days(raw: DataFrame) -> DataFrame:
    """Calendar days strictly inside the span with no raw rows, with their loaded neighbours.

    Each gap between consecutive loaded dates is expanded with ``sequence``;
    the calendar has one row per loaded day, so this stays small.
    """
    cal = loaded_calendar(raw).where(F.col("next_loaded_date").isNotNull())
    gaps = cal.where(F.datediff("next_loaded_date", "loaded_date") > 1)
    days = gaps.select(
        F.explode(F.sequence(F.date_add("loaded_date", 1), F.date_sub("next_loaded_date", 1)))
        .alias("missing_date"),
        F.col("loaded_date").alias("previous_loaded_date"),
        "next_loaded_date",
    )
    return days


def date_dimension(raw: DataFrame) -> DataFrame:
    """One row per calendar date of the span: parts, loaded flag, models listed."""
    per_day = raw.groupBy("snapshot_date").agg(F.count_distinct("model_id").alias("model_count"))
    bounds = per_day.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    d = F.col("date_day")
    return days.join(per_day.withColumnRenamed("snapshot_date", "date_day"), "date_day", "left").select(
        "date_day",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        (((F.dayofweek(d) + 5) % 7) + 1).alias("day_of_week"),
        F.col("model_count").isNotNull().alias("is_loaded"),
        F.coalesce(F.col("model_count"), F.lit(0)).cast("bigint").alias("model_count"),
    )


def provider_dimension(staged: DataFrame) -> DataFrame:
    """Every provider ever seen: first and last seen, models ever and listed now."""
    newest = staged.select(F.max("snapshot_date")).scalar()
    per = staged.groupBy("provider").agg(
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count_distinct("model_id").alias("models_ever"),
        F.count_distinct(F.when(F.col("snapshot_date") == newest, F.col("model_id"))).alias("active_models"),
    )
    return per.select("provider", "first_seen_date", "last_seen_date", "models_ever", "active_models",
                      (F.col("active_models") > 0).alias("is_active"))


def catalog_day_counts(daily: DataFrame, raw: DataFrame) -> DataFrame:
    """Per loaded day: rows, distinct models and providers, pricing counts, load time span."""
    counts = daily.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("model_id").alias("model_count"),
        F.count_distinct("provider").alias("provider_count"),
        F.count_if("is_free").cast("bigint").alias("free_count"),
        F.count_if("is_variable_pricing").cast("bigint").alias("variable_count"),
        F.count_if(F.col("blended_price_per_1m_tokens") > 0).cast("bigint").alias("paid_count"),
    )
    loads = raw.groupBy("snapshot_date").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return counts.join(loads, "snapshot_date", "left")


def model_lifecycle_summary(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Per model: listing span, days listed, listing spells, price versions and input-price range.

    Each part is aggregated per model before the joins, so every join is
    one-to-one on model_id.
    """
    seen = raw.groupBy("model_id").agg(
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count_distinct("snapshot_date").alias("days_listed"),
    )
    spells = _spells(raw).groupBy("model_id").agg(F.count(F.lit(1)).alias("listing_spells"))
    versions = history.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("price_versions"),
        F.min("input_price_per_1m_tokens").alias("min_input_price"),
        F.max("input_price_per_1m_tokens").alias("max_input_price"),
    )
    newest = raw.select(F.max("snapshot_date")).scalar()
    return seen.join(spells, "model_id").join(versions, "model_id", "left").select(
        "model_id", F.substring_index("model_id", "/", 1).alias("provider"), "first_seen_date",
        "last_seen_date", "days_listed", "listing_spells",
        F.coalesce(F.col("price_versions"), F.lit(0)).cast("bigint").alias("price_versions"),
        "min_input_price", "max_input_price",
        (F.col("last_seen_date") == newest).alias("is_active"),
    )


def alerts_by_provider(changes: DataFrame, threshold: float = 50) -> DataFrame:
    """Moves above ``threshold`` percent per week (its Monday) and provider, for a weekly alert digest."""
    return (
        moves_above_threshold(changes, threshold)
        .groupBy(F.to_date(F.trunc("changed_on", "week")).alias("week_start"), "provider")
        .agg(F.count(F.lit(1)).alias("move_count"))
    )


def market_price_index(day_rows: DataFrame) -> DataFrame:
    """Price index of the whole market, 100 on the first loaded date.

    Each loaded date moves it by the geometric mean of the price ratios of models that have a price on this
    and on the previous loaded date, so launches and delistings alone do not move it.
    """
    price = blended_price(F.col("input_price_per_1m_tokens"), F.col("output_price_per_1m_tokens"))
    priced = day_rows.select("model_id", "snapshot_date", price.alias("price")).where("price > 0")
    by_model = Window.partitionBy("model_id").orderBy("snapshot_date")
    steps = priced.select(
        "snapshot_date", F.lag("snapshot_date").over(by_model).alias("_since"),
        F.log(F.col("price").cast("double") / F.lag("price").over(by_model).cast("double")).alias("_step"),
    )
    relatives = steps.groupBy("snapshot_date", "_since").agg(
        F.count("_step").alias("_matched"), F.avg("_step").alias("_mean"))
    days = loaded_calendar(day_rows)
    matched = days.join(relatives, (days["loaded_date"] == relatives["snapshot_date"])
                        & (days["prev_loaded_date"] == relatives["_since"]), "left")
    so_far = Window.orderBy("loaded_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return matched.select(
        F.col("loaded_date").alias("snapshot_date"), F.coalesce("_matched", F.lit(0)).cast("bigint").alias("matched_models"),
        (100 * F.exp(F.sum(F.coalesce("_mean", F.lit(0.0))).over(so_far))).alias("price_index"),
    )


def cheaper_alternatives(current: DataFrame) -> DataFrame:
    """For each paid model, the cheapest one of its modality with at least its context length, if cheaper.

    ``current`` holds one row per listed model.  The cheapest model of each (modality, context length) is
    found first, so the running minimum sees one row per length, not per model.
    """
    price = blended_price(F.col("input_price_per_1m_tokens"), F.col("output_price_per_1m_tokens"))
    paid = current.select("model_id", "modality", "context_length", price.alias("price")).where(
        "price > 0 and modality is not null and context_length is not null")
    best = paid.groupBy("modality", "context_length").agg(F.min(F.struct("price", "model_id")).alias("best"))
    as_long = Window.partitionBy("modality").orderBy(F.desc("context_length"))
    best = best.select("modality", "context_length", F.min("best").over(as_long).alias("best"))
    return paid.join(best, ["modality", "context_length"]).where(F.col("best.price") < F.col("price")).select(
        "model_id", F.col("price").alias("blended_price_per_1m_tokens"),
        F.col("best.model_id").alias("alternative_model_id"), F.col("best.price").alias("alternative_blended_price"),
    )
