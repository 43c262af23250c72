"""Prepare a corpus for training: keep clean, single documents and encode them.

``STAGES`` are applied in order; each takes (spark, documents, folder) and works on all documents that the
one before it kept.  ``run`` writes the result of each stage as Parquet, so a lost executor never costs more
than the stage at hand.

Stages judge rows, not ids: those that drop copies number their rows first, so rows that repeat an id or have
none are told apart.  Of equal rows one stays.  Extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dedup
from snapledger.llm.corpus_queries import read
from snapledger.session import materialize


def numbered(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each whole document behind a number of its own, ``row``; written, so that the numbers stay."""
    whole = F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document")
    return materialize(documents.select(F.monotonically_increasing_id().alias("row"), whole), spark, "numbered")


def by_row(rows: DataFrame) -> DataFrame:
    """Texts of numbered documents with the row's number as their id."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents except those whose number is a ``doc_id`` of ``rejected``."""
    return rows.join(rejected.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language (no text, or no letter in it), and fill in missing values of ``lang``."""
    model = language_id.train(documents, F.lit(True))
    if not model.languages:
        return documents
    whole = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("doc_id"), "text")
    found = language_id.identify_language(whole, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select("doc_id.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*documents.columns)


def drop_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each text, comparing white space as equal."""
    rows = numbered(spark, documents)
    return without(rows, exact_dedup.find_copies(spark, by_row(rows)).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 of its runs of five words."""
    rows = numbered(spark, documents)
    return without(rows, near_dedup.group_near_copies(spark, by_row(rows)).where(~F.col("kept")))


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark.

    The text alone decides, so a digest of it names the rows to drop.
    """
    digest = F.sha2(documents["text"], 256)
    found = decontamination.find_benchmark_passages(spark, documents.select(digest.alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    spoiled = found.where(decontamination.is_contaminated()).select("doc_id").distinct()
    return documents.join(spoiled, digest == spoiled["doc_id"], "left_anti")


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` by ``token_ids`` of the byte-level BPE; a column of that name in the input is replaced, too."""
    others = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name not in ("text", "token_ids")))
    encoded = byte_bpe.encode_documents(documents.select(others.alias("doc_id"), "text"), byte_bpe.read_vocabulary())
    return encoded.select("doc_id.*", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    documents = read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), spark, name.replace(" ", "-"))
    return documents
