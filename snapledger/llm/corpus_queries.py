"""The corpus operators over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Each function takes the Spark session and the folder, reads whole tables and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm import (
    byte_bpe,
    centroid_clustering,
    decontamination,
    exact_dedup,
    importance_resampling,
    language_id,
    license_scan,
    near_dedup,
    pii,
    sequence_packing,
    substring_dedup,
    token_counts,
    toxicity,
)

#: Documents with more tokens than this don't fit one training sequence.
SEQUENCE_TOKENS = 2048
#: Tokens of a packed sequence, and the token behind each document in it.
PACKED_TOKENS, END_TOKEN = 4096, 1
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(n_folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds; null ids are in none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n_folds))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and labels of each document."""
    found = license_scan.scan_licenses(read(spark, folder, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from two folds of three."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = language_id.train(documents, fold(3) != 1)
    return language_id.identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of the bytes decoded from them."""
    vocabulary = byte_bpe.read_vocabulary()
    encoded = byte_bpe.encode_documents(read(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training sequence."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), token_counts.read_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays."""
    return exact_dedup.find_copies(spark, read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three folds of four."""
    documents = read(spark, folder, "documents")
    classifier = toxicity.train(documents, read(spark, folder, "labels"), fold(4) != 2)
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    return toxicity.score_toxicity(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and whether that spoils it for training."""
    found = decontamination.find_benchmark_passages(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 0.8 of their word pairs, and the one of each that stays."""
    return near_dedup.group_near_copies(spark, read(spark, folder, "documents"), shingle_words=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 50 words that stand in an earlier one."""
    cut = substring_dedup.remove_repeated_passages(spark, read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind of strict finds, and the places of all finds."""
    documents = read(spark, folder, "documents")
    found = pii.find_personal_data(documents, pii.train(documents))
    counts = {f"n_{kind}": F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)") for kind in pii.KINDS}
    return found.select(
        "doc_id", *(count.alias(name) for name, count in counts.items()),
        F.sha2(pii.as_text("base"), 256).alias("base_sha256"), pii.as_text("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of each piece of a document, with a checksum of its tokens."""
    documents = read(spark, folder, "documents")
    pieces = sequence_packing.cut_documents(documents, token_counts.read_tokenizer(), END_TOKEN, PACKED_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return sequence_packing.pack(spark, pieces, PACKED_TOKENS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding, with the distance to its centroid and the sums of distances."""
    vectors = read(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", centroid_clustering.whole_components(F.col("embedding")).alias("components"))
    found = centroid_clustering.cluster_vectors(spark, vectors, clusters=40, rounds=5, seed=2)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark; the others have no rank."""
    return importance_resampling.draw_like_target(
        spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=10, seed=2024
    )
