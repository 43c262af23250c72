"""All stages of the corpus pipeline over made-up documents with repeated ids, equal rows and missing values."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapledger.llm import byte_bpe

SCHEMA = "doc_id bigint, text string, lang string, source string, row int, token_ids string"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base, spoiled = prose(200, 1), prose(30, 7)
    near = base.replace(" ", " new ", 1)
    rows = [
        (1, base, "en"), (5, near, "en"), (5, prose(90, 2), "en"),  # a near copy shares its id with another text
        (6, prose(80, 3), "en"), (6, prose(80, 3), "en"), (None, prose(80, 4), None), (None, prose(80, 4), None),
        (None, prose(80, 5), "en"), (8, None, "en"), (9, "", "en"), (10, "12 34 !", "en"), (11, f"x {spoiled} y", "en"),
        (12, prose(80, 3).replace(" ", " \n"), "en"),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame([(*row, "web", 0, "old") for row in rows], SCHEMA)
    table.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, spoiled)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_text_stays_once(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "row", "token_ids"]
    codec = byte_bpe.codec_of(byte_bpe.read_vocabulary())
    texts = sorted(" ".join(codec.decode(row["token_ids"]).decode().split()) for row in found.collect())
    base = prose(200, 1)
    single = sorted(prose(90 if seed == 2 else 80, seed) for seed in (2, 3, 4, 5))
    assert [text for text in texts if len(text) < 900] == single
    assert [text for text in texts if len(text) >= 900] in ([base], [base.replace(" ", " new ", 1)])
    assert {row["lang"] for row in found.collect()} == {"en"}  # filled in where it was missing


def test_stages_keep_the_columns_and_accept_no_rows(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).schema == documents.schema
        assert stage(spark, documents.where(F.lit(False)), folder).count() == 0
