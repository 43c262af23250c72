"""Staging and latest catalogue as views that always show the raw table's current content.

A view keeps the text of its query, not a plan or a copy.  Spark resolves the text again at each read and so
lists the raw table's files again: a day loaded or replaced after the view was defined is there at the next read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from snapledger.plans.marts import LATEST_COLUMNS
from snapledger.plans.staging import RAW_COLUMNS, staging_view_text
from snapledger.session import let_last_key_win


def latest_view_text(raw: str) -> str:
    """SQL text of the newest loaded day's models; of a model's repeats the last load wins, then the greatest text."""
    newest = f"(select * from {raw} where snapshot_date = (select max(snapshot_date) from {raw}))"
    row = f"max_by(struct({', '.join(RAW_COLUMNS)}), struct(loaded_at, raw_json))"
    single = f"(select one.* from (select {row} as one from {newest} group by model_id))"
    return f"select {', '.join(LATEST_COLUMNS)} from ({staging_view_text(single)})"


def define_live_views(spark: SparkSession, raw_path: str, staging: str = "live_staging", latest: str = "live_latest",
                      temporary: bool = True) -> None:
    """Define both views over the raw table at ``raw_path``, which must hold a day.

    Temporary views last as long as the session; others go to its catalogue, where other sessions see them.
    """
    let_last_key_win(spark)
    kind = "temporary view" if temporary else "view"
    raw = f"parquet.`{raw_path}`"
    for name, text in ((staging, staging_view_text(raw)), (latest, latest_view_text(raw))):
        spark.sql(f"create or replace {kind} {name} as {text}")
