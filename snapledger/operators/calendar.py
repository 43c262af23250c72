"""The calendar of loaded dates.

A snapshot table is loaded on some calendar days and not on others.  Many
rules are stated in loaded dates ("the previous loaded date"), so we number
the distinct loaded dates once.  The calendar has one row per loaded day, so
its size is bounded by the length of the span, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def loaded_calendar(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """One row per distinct loaded date with its neighbours and ordinal.

    Columns: loaded_date, prev_loaded_date, next_loaded_date, loaded_ordinal (1-based).
    """
    days = df.select(F.col(date_col).alias("loaded_date")).where("loaded_date is not null").distinct()
    w = Window.orderBy("loaded_date")
    return days.select(
        "loaded_date",
        F.lag("loaded_date").over(w).alias("prev_loaded_date"),
        F.lead("loaded_date").over(w).alias("next_loaded_date"),
        F.row_number().over(w).cast("bigint").alias("loaded_ordinal"),
    )
