"""Run a Python function over document texts in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Texts are handed over in groups of about this many bytes, so that memory stays bounded.
GROUP_BYTES = 4 << 20

Describe = Callable[[list[bytes]], Iterable[tuple]]


class Memo(dict):
    """Results by key, computed on first use; emptied by ``trim`` once it holds ``limit`` keys."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def groups_by_bytes(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Cut a list into (start, stop) groups of about ``GROUP_BYTES``; a longer text is a group of its own."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > GROUP_BYTES:
            yield start, at
            start = size = 0
            start = at
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(documents: DataFrame, results: str, worker: Callable[[], Describe], text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and the columns ``results`` (a DDL string).

    ``worker`` is called once per task and returns a function that takes a list of UTF-8 texts (null is
    handed over as empty) and yields one tuple of results for each.
    """
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), *StructType.fromDDL(results)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = worker()
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            for start, stop in groups_by_bytes(texts):
                columns = zip(*describe(texts[start:stop]), strict=True)
                arrays = [pa.array(values, field.type) for values, field in zip(columns, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *arrays], schema=arrow)

    return documents.select("doc_id", F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)
