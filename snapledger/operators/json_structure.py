"""Which fields JSON records carry, without knowing them beforehand.

Many records share one structure: the same keys with the same types at every depth.  Rows are first counted by
structure, so that only one record of each has to be walked through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.json_fields import parse_single
from snapledger.session import let_last_key_win, materialize


def json_type(value: Column) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'list' for a VARIANT."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "list").when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind)).otherwise("number")
    )


def _fields_of(spark: SparkSession, examples: DataFrame) -> DataFrame:
    """``structure``, ``field_path`` and ``json_type`` of every key of the records ``doc``, level by level."""
    level, found = examples.select("structure", F.lit("").alias("above"), F.col("doc").alias("node")), []
    while not level.isEmpty():
        keys = level.lateralJoin(spark.tvf.variant_explode(F.col("node").outer()))
        fields = keys.select("structure", F.concat("above", "key").alias("field_path"), json_type(F.col("value")).alias("json_type"), "value")
        fields = materialize(fields.where("field_path is not null"), spark, "json-fields")
        found.append(fields.drop("value"))
        level = fields.where("json_type = 'object'").select("structure", F.concat("field_path", F.lit(".")).alias("above"), F.col("value").alias("node"))
    empty = spark.createDataFrame([], "structure string, field_path string, json_type string")
    return reduce(DataFrame.unionByName, found, empty).distinct()  # keys with dots in them may give one path twice


def field_types(spark: SparkSession, records: DataFrame, text: str, date: str) -> DataFrame:
    """Fields of the JSON objects in the column ``text``: types, number of records, first and last ``date``.

    A field is a key at any depth outside lists; ``field_path`` joins the keys from the top with dots.  Texts
    that are not one JSON object add nothing.  Of a repeated key the last value counts.
    """
    let_last_key_win(spark)
    doc = F.expr(parse_single(text))
    typed = records.select(F.schema_of_variant(doc).alias("structure"), F.xxhash64(text).alias("_hash"), F.col(date).alias("_date"))
    structures = materialize(
        typed.where(F.col("structure").startswith("OBJECT")).groupBy("structure")
        .agg(F.count("*").alias("n"), F.min("_date").alias("first_date"), F.max("_date").alias("last_date"), F.min("_hash").alias("_hash")),
        spark, "json-structures")
    # the texts behind the hashes; a text of another structure may share one by chance
    examples = records.select(F.col(text), F.xxhash64(text).alias("_hash")).join(structures.select("structure", "_hash"), "_hash")
    examples = examples.withColumn("doc", doc).where(F.schema_of_variant("doc") == F.col("structure"))
    examples = materialize(examples.groupBy("structure").agg(F.min(text).alias(text)).select("structure", doc.alias("doc")), spark, "json-examples")
    return _fields_of(spark, examples).join(structures, "structure").groupBy("field_path", "json_type").agg(
        F.sum("n").alias("record_count"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
