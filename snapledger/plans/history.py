"""Type 2 price history of the catalogue and the views derived from it.

The history tracks both per-million prices, the context length, the maximum
completion tokens and the variable-pricing flag.  A model's row opens a new
version when it is the model's first row, when the model was missing on the
previous loaded date (a relisting), or when a tracked value changed.  A
rename alone opens no version: descriptive columns come from the version's
first day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.operators.calendar import loaded_calendar
from snapledger.operators.dedup import best_row_per_key
from snapledger.operators.scd2 import apply_snapshot, rebuild_history
from snapledger.plans.staging import (
    RAW_COLUMNS,
    STAGED_WITH_RECORD_SQL,
    STAGING_COLUMNS,
    TRACKED_COLUMNS,
    stage_models,
)
from snapledger.session import materialize, new_work_dir

HISTORY_COLUMNS = (
    "model_id", "provider", "model_name", "snapshot_date", "context_length",
    "max_completion_tokens", "input_price_per_1m_tokens", "output_price_per_1m_tokens",
    "is_variable_pricing", "is_free", "valid_from", "valid_to",
)
_CARRIED = ("provider", "model_name", "snapshot_date", "is_free")
_DAY_COLUMNS = HISTORY_COLUMNS[:10]


def stage_once(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Stage every raw row once, with its record key, and write it.

    Every later step reads the written copy, so the JSON is parsed once per
    run; the copy also cuts the lineage.
    """
    return materialize(stage_models(raw, record_key=True), spark, "staged")


class StagedDays:
    """The rows of ``stage_once``, kept by day while a raw table changes day by day.

    Put each day that was loaded again into ``changed``; only those days are parsed anew.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._path, self._schema = spark, new_work_dir(spark, "staged-days"), None
        self.changed: set[dt.date] = set()

    def rows(self, raw: DataFrame) -> DataFrame:
        """Staged rows of ``raw``, the whole table as it is now."""
        new = stage_models(raw if self._schema is None else raw.where(F.col("snapshot_date").isin(self.changed)), record_key=True)
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(self._path)
        self._schema = new.schema
        self.changed.clear()
        return self._spark.read.schema(self._schema).parquet(self._path).select(*self._schema.names)


def resolve_day_rows(spark: SparkSession, raw: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One staging row (all 19 columns) per (model_id, snapshot_date).

    Of a day's repeats, the latest ``loaded_at`` wins (NULL is oldest), then
    the greatest record text.  The text is large, so it is not shuffled:
    rows are ranked on the load time and a record key (hash and length).  A
    day whose winning load time is shared by different texts is *tied*; only
    those rows are read again with their text and decided exactly.
    ``staged`` is ``stage_once(spark, raw)`` when the caller already has it;
    otherwise staging is computed here, and the JSON is still parsed only
    once, because the ranked rows are written before anything else reads them.
    """
    staged = staged if staged is not None else stage_models(raw, record_key=True)
    has_load = F.col("loaded_at").isNotNull()
    high = F.struct(has_load.alias("l"), F.col("loaded_at").alias("t"),
                    F.col("_record_hash").alias("h"), F.col("_record_len").alias("n"))
    low = F.struct(has_load.alias("l"), F.col("loaded_at").alias("t"),
                   F.bitwise_not("_record_hash").alias("h"), F.bitwise_not("_record_len").alias("n"))
    values = [c for c in STAGING_COLUMNS if c not in ("model_id", "snapshot_date")]
    per_day = staged.groupBy("model_id", "snapshot_date").agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), high).alias("_win"),
        F.max(high).alias("_hi"),
        F.max(low).alias("_lo"),
    )
    # _hi and _lo share the winning load time; their keys differ exactly when
    # rows of that load time carry different texts.
    tied = (F.col("_hi.h") != F.bitwise_not(F.col("_lo.h"))) | (F.col("_hi.n") != F.bitwise_not(F.col("_lo.n")))
    firsts = materialize(
        per_day.select("model_id", "snapshot_date", *[F.col(f"_win.{c}").alias(c) for c in values],
                       tied.alias("_tied")),
        spark, "day-rows",
    )
    clear = firsts.where(~F.col("_tied")).select(*STAGING_COLUMNS)
    tied = firsts.where(F.col("_tied")).select("model_id", "snapshot_date", "loaded_at")
    if tied.isEmpty():
        return clear
    k = tied.select(*[F.col(c).alias(f"_k_{c}") for c in ("model_id", "snapshot_date", "loaded_at")])
    cond = (
        (F.col("model_id") == F.col("_k_model_id"))
        & (F.col("snapshot_date") == F.col("_k_snapshot_date"))
        & F.col("loaded_at").eqNullSafe(F.col("_k_loaded_at"))
    )
    candidates = raw.join(k, cond, "left_semi")
    best = best_row_per_key(candidates, ["model_id", "snapshot_date"], F.col("raw_json"), RAW_COLUMNS)
    return clear.unionByName(stage_models(best).select(*STAGING_COLUMNS))


def model_price_history(day_rows: DataFrame) -> DataFrame:
    """Every model's versions rebuilt from one row per (model, day)."""
    rows = day_rows.select(*_DAY_COLUMNS)
    cal = loaded_calendar(day_rows)
    hist = rebuild_history(rows, "model_id", TRACKED_COLUMNS, _CARRIED, calendar=cal)
    return hist.select(*HISTORY_COLUMNS)


def write_history(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Write a history to a new folder (never the one being read) and read it back."""
    return materialize(history.repartition("model_id"), spark, "history")


def apply_daily_snapshot(spark: SparkSession, history: DataFrame, raw: DataFrame, day) -> DataFrame:
    """Advance ``history`` by loaded date ``day`` of ``raw``."""
    d = F.lit(day).cast("date")
    day_rows = resolve_day_rows(spark, raw.where(F.col("snapshot_date") == d)).select(*_DAY_COLUMNS)
    return apply_snapshot(history, day_rows, day, "model_id", TRACKED_COLUMNS).select(*HISTORY_COLUMNS)


HISTORY_SCHEMA = (
    "model_id string, provider string, model_name string, snapshot_date date, "
    "context_length bigint, max_completion_tokens bigint, "
    "input_price_per_1m_tokens decimal(18,6), output_price_per_1m_tokens decimal(18,6), "
    "is_variable_pricing boolean, is_free boolean, valid_from date, valid_to date"
)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def history_daily_fold(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Replay every loaded date in order through the one-day update.

    The day rows are resolved once and written partitioned by date, so each
    step reads one partition.  Closed versions never change in a forward
    replay, so each step carries only the open versions (one per listed
    model) into the join.  A step writes its result once, split into
    ``_open=true`` and ``_open=false`` folders; the next step reads the open
    folder, which also cuts the lineage, and the final history is every
    step's closed folder plus the last step's open one.
    """
    days_path = new_work_dir(spark, "fold-days")
    resolve_day_rows(spark, raw).select(*_DAY_COLUMNS).write.partitionBy("snapshot_date").parquet(days_path)
    day_rows = spark.read.parquet(days_path)
    dates = [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    root = new_work_dir(spark, "fold")
    open_ = empty_history(spark)
    for i, day in enumerate(dates):
        rows = day_rows.where(F.col("snapshot_date") == F.lit(day)).select(*_DAY_COLUMNS)
        step = apply_snapshot(open_, rows, day, "model_id", TRACKED_COLUMNS).select(*HISTORY_COLUMNS)
        step.withColumn("_open", F.col("valid_to").isNull()).write.partitionBy("_open").parquet(
            f"{root}/step={i:06d}")
        open_ = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/step={i:06d}/_open=true")
    if not dates:
        return empty_history(spark)
    steps = spark.read.schema(f"{HISTORY_SCHEMA}, step int, _open boolean").parquet(root)
    final = (~F.col("_open")) | (F.col("step") == len(dates) - 1)
    return steps.where(final).select(*HISTORY_COLUMNS)


def version_count(history: DataFrame) -> DataFrame:
    """Versions per model, open versions and the open version's start."""
    is_open = F.col("valid_to").isNull()
    return history.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("price_version_count"),
        F.count_if(is_open).cast("bigint").alias("open_versions"),
        F.max(F.when(is_open, F.col("valid_from"))).alias("current_valid_from"),
    )


def version_deltas(history: DataFrame) -> DataFrame:
    """Differences of each version's prices from the previous version's."""
    w = Window.partitionBy("model_id").orderBy("valid_from")
    prev_in = F.lag("input_price_per_1m_tokens").over(w)
    prev_out = F.lag("output_price_per_1m_tokens").over(w)
    prev_var = F.lag("is_variable_pricing").over(w)
    d = history.select(
        "model_id",
        F.row_number().over(w).cast("bigint").alias("version_number"),
        "valid_from",
        F.coalesce(F.col("input_price_per_1m_tokens") - prev_in, F.lit(0)).cast("decimal(19,6)")
        .alias("input_diff"),
        F.coalesce(F.col("output_price_per_1m_tokens") - prev_out, F.lit(0)).cast("decimal(19,6)")
        .alias("output_diff"),
        prev_var.alias("old_is_variable_pricing"),
        F.col("is_variable_pricing").alias("new_is_variable_pricing"),
    )
    return d.where(F.col("version_number") > 1)


def model_version_timeline(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Each version with the number of loaded dates it covers.

    Loaded dates are numbered once (a calendar bounded by the span); a
    version covers the ordinals from its start to the ordinal before its end,
    so no range join is needed.
    """
    cal = loaded_calendar(raw)
    ords = cal.select(F.col("loaded_date"), "loaded_ordinal")
    n_loaded = cal.count()
    w = Window.partitionBy("model_id").orderBy("valid_from")
    h = history.select(
        "model_id", F.row_number().over(w).cast("bigint").alias("version_number"), "valid_from",
        "valid_to", "input_price_per_1m_tokens", "output_price_per_1m_tokens", "is_variable_pricing",
    )
    start = ords.select(F.col("loaded_date").alias("valid_from"), F.col("loaded_ordinal").alias("_s"))
    end = ords.select(F.col("loaded_date").alias("valid_to"), F.col("loaded_ordinal").alias("_e"))
    joined = h.join(start, "valid_from", "left").join(end, "valid_to", "left")
    end_excl = F.coalesce(F.col("_e"), F.lit(n_loaded + 1))
    return joined.select(
        "model_id", "version_number", "valid_from", "valid_to", "input_price_per_1m_tokens",
        "output_price_per_1m_tokens", "is_variable_pricing",
        (end_excl - F.col("_s")).cast("bigint").alias("loaded_days"),
    )


# DuckDB statement of the rebuilt history over a view ``model_snapshots``.
MODEL_PRICE_HISTORY_SQL = """
with st as ({staged}),
d as (
    select * from (
        select *, row_number() over (
            partition by model_id, snapshot_date
            order by (loaded_at is null), loaded_at desc, raw_json desc) as rn
        from st) where rn = 1
),
cal as (
    select snapshot_date,
        lag(snapshot_date) over (order by snapshot_date) as prev_ld,
        lead(snapshot_date) over (order by snapshot_date) as next_ld
    from (select distinct snapshot_date from model_snapshots)
),
x as (
    select d.*, cal.prev_ld,
        lag(d.snapshot_date) over w as p_date,
        lag(input_price_per_1m_tokens) over w as p_in,
        lag(output_price_per_1m_tokens) over w as p_out,
        lag(context_length) over w as p_ctx,
        lag(max_completion_tokens) over w as p_mct,
        lag(is_variable_pricing) over w as p_var
    from d join cal using (snapshot_date)
    window w as (partition by model_id order by d.snapshot_date)
),
y as (
    select *,
        (p_date is null or p_date is distinct from prev_ld
         or p_in is distinct from input_price_per_1m_tokens
         or p_out is distinct from output_price_per_1m_tokens
         or p_ctx is distinct from context_length
         or p_mct is distinct from max_completion_tokens
         or p_var is distinct from is_variable_pricing) as is_start
    from x
),
z as (
    select *, sum(case when is_start then 1 else 0 end) over (
        partition by model_id order by snapshot_date rows unbounded preceding) as vno
    from y
),
v as (select *, max(snapshot_date) over (partition by model_id, vno) as vl from z)
select v.model_id, v.provider, v.model_name, v.snapshot_date, v.context_length,
    v.max_completion_tokens, v.input_price_per_1m_tokens, v.output_price_per_1m_tokens,
    v.is_variable_pricing, v.is_free, v.snapshot_date as valid_from, cal.next_ld as valid_to
from v left join cal on cal.snapshot_date = v.vl
where v.is_start
"""
MODEL_PRICE_HISTORY_SQL = MODEL_PRICE_HISTORY_SQL.replace("{staged}", STAGED_WITH_RECORD_SQL)
