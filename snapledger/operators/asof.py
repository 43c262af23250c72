"""As-of join: for each probe, the last event of its key up to a date.

Events and probes are put in one order by key and date, cut into ranges, and each probe takes the last event
before it.  Where a range begins in the middle of a key, that event lies in an earlier range and is carried over.
The work is thus one sort of both sides, however many events and probes a key has, and a key that holds a third
of all probes spreads over as many ranges as it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.session import materialize


def last_event_before(spark: SparkSession, probes: DataFrame, events: DataFrame, key: str, probe_date: str,
                      event_date: str, event: str = "event") -> DataFrame:
    """The probes with a struct ``event``: all columns of the event of their key with the greatest date up to theirs.

    ``event`` is NULL if there is none, or if the probe's key or date is NULL.  A key has at most one event a date.
    """
    probe, known = F.struct(*probes.columns), F.struct(*events.columns)
    nothing = {"_probe": F.lit(None).cast(probes.select(probe).schema[0].dataType),
               "_event": F.lit(None).cast(events.select(known).schema[0].dataType)}
    both = events.select(F.col(key).alias("_key"), F.col(event_date).alias("_at"), nothing["_probe"].alias("_probe"), known.alias("_event"))
    both = both.unionByName(
        probes.select(F.col(key).alias("_key"), F.col(probe_date).alias("_at"), probe.alias("_probe"), nothing["_event"].alias("_event")))
    # an event goes before the probes of its day; the hash lets many probes of one day be cut, too
    both = both.withColumns({"_is_probe": F.col("_probe").isNotNull(), "_tie": F.xxhash64("_probe")})
    order = ["_key", "_at", "_is_probe", "_tie"]
    ranges = materialize(both.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), spark, "as-of-ranges")

    so_far = Window.partitionBy("_range", "_key").orderBy("_at", "_is_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranges.withColumn("_last", F.last("_event", ignorenulls=True).over(so_far)).where("_is_probe")
    ends = ranges.groupBy("_range", "_key").agg(F.max_by("_event", F.when(~F.col("_is_probe"), F.col("_at"))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    carried = ends.select("_range", "_key", F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null")
    found = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.coalesce("_last", "_carried"))
    return inside.join(carried, ["_range", "_key"], "left").select("_probe.*", found.alias(event))
