"""Type 2 history of keyed full snapshots.

A *version* is a maximal run of a key's rows on consecutive loaded dates with
equal tracked values (NULL equal to NULL).  It is valid on the half-open
interval ``[valid_from, valid_to)`` of snapshot dates; ``valid_to`` is the
first loaded date after its last row, NULL while it is current.  A loaded
date on which the key is missing closes its version (a delisting); a date on
which nothing was loaded closes nothing.

``rebuild_history`` derives all versions from all snapshots in one job (gaps
and islands over a window partitioned by key).  ``apply_snapshot`` advances a
history by one day, which is what a daily schedule does.  Both give the same
intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.asof import last_event_before
from snapledger.operators.calendar import loaded_calendar


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def rebuild_history(rows: DataFrame, key: str, tracked: Sequence[str], carried: Sequence[str],
                    date_col: str = "snapshot_date", calendar: DataFrame | None = None) -> DataFrame:
    """All versions of every key from one row per (key, date).

    ``carried`` columns are taken from a version's first row.  ``calendar``
    (from ``loaded_calendar``) defaults to the dates present in ``rows``.
    Output: key, carried columns, tracked columns, valid_from, valid_to.
    """
    cal = calendar if calendar is not None else loaded_calendar(rows, date_col)
    with_prev = rows.join(
        cal.select(F.col("loaded_date").alias(date_col), "prev_loaded_date"), date_col, "left"
    )
    w = Window.partitionBy(key).orderBy(date_col)
    lagged = with_prev.select(
        "*",
        F.lag(date_col).over(w).alias("_prev_row_date"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
    )
    changed = ~_same(tracked, "", "_prev_")
    starts = (
        F.col("_prev_row_date").isNull()
        | F.col("_prev_row_date").eqNullSafe(F.col("prev_loaded_date")).__invert__()
        | changed
    )
    numbered = lagged.withColumn(
        "_version",
        F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    value_cols = [c for c in list(carried) + list(tracked) if c not in (key,)]
    versions = numbered.groupBy(key, "_version").agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.col(date_col)).alias("_first"),
        F.min(date_col).alias("valid_from"),
        F.max(date_col).alias("_last_date"),
    )
    ends = cal.select(F.col("loaded_date").alias("_last_date"), F.col("next_loaded_date").alias("valid_to"))
    return versions.join(ends, "_last_date", "left").select(
        key, *[F.col(f"_first.{c}").alias(c) for c in value_cols], "valid_from", "valid_to"
    )


def apply_snapshot(history: DataFrame, day_rows: DataFrame, day, key: str,
                   tracked: Sequence[str], date_col: str = "snapshot_date") -> DataFrame:
    """Advance ``history`` by the full snapshot ``day_rows`` of loaded date ``day``.

    Redoing a day is safe: versions opened on ``day`` are dropped and those
    closed on ``day`` reopened before the day is applied.  Only open versions
    take part in the join; closed ones pass through untouched.
    """
    d = F.lit(day).cast("date")
    cols = history.columns
    value_cols = [c for c in cols if c not in (key, "valid_from", "valid_to")]
    undone = history.where(F.col("valid_from") != d).withColumn(
        "valid_to", F.when(F.col("valid_to") == d, F.lit(None).cast("date")).otherwise(F.col("valid_to"))
    )
    closed = undone.where(F.col("valid_to").isNotNull())
    open_ = undone.where(F.col("valid_to").isNull())

    day_side = day_rows.select(key, *[F.col(c).alias(f"_d_{c}") for c in value_cols if c != date_col], F.lit(True).alias("_listed"))
    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    joined = o.join(day_side, F.col(f"_o_{key}").eqNullSafe(F.col(key)), "full_outer")  # NULL is a key like others
    has_old = F.col("_o_valid_from").isNotNull()
    has_new = F.col("_listed").isNotNull()
    equal = _same(tracked, "_o_", "_d_")

    keep_old = joined.where(has_old).select(
        *[F.col(f"_o_{c}").alias(c) for c in cols if c != "valid_to"],
        F.when(has_new & equal, F.lit(None).cast("date")).otherwise(d).alias("valid_to"),
    )
    opened = joined.where(has_new & (~has_old | ~equal)).select(
        F.col(key),
        *[(d if c == date_col else F.col(f"_d_{c}")).alias(c) for c in value_cols],
        d.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    return closed.select(*cols).unionByName(keep_old.select(*cols)).unionByName(opened.select(*cols))


def version_at(history: DataFrame, probes: DataFrame, key: str, probe_date: str,
               history_cols: Sequence[str]) -> DataFrame:
    """Each probe with the key's version valid on ``probe_date``, if any.

    The last version that began by then is the only candidate, because a key's intervals never overlap.
    History columns are returned with a ``v_`` prefix.
    """
    versions = history.select(key, *history_cols)
    found = last_event_before(history.sparkSession, probes, versions, key, probe_date, "valid_from", "_version")
    valid = F.col("_version.valid_to").isNull() | (F.col(probe_date) < F.col("_version.valid_to"))
    return found.select(*probes.columns, *[F.when(valid, F.col(f"_version.{c}")).alias(f"v_{c}") for c in history_cols])
