"""Claims on a table, so that only one run at a time works on it, whichever application it belongs to.

A claim is a file that the storage creates only if it isn't there yet: of two runs that start together one gets it.
The run removes it at the end.  A run that dies leaves its claim behind; the next one then fails with the file's
path and owner, and an operator removes the file once it is certain that the run is gone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class AlreadyClaimed(RuntimeError):
    """Another run works on the table."""


@contextmanager
def claim(spark: SparkSession, table_path: str) -> Iterator[None]:
    """Hold the claim on the table at ``table_path``, a file beside it, or raise ``AlreadyClaimed``."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}.claim")
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    try:
        out = files.create(path, False)  # never replaces a file
    except Py4JJavaError as error:
        if not files.exists(path):
            raise
        raise AlreadyClaimed(f"another run holds {path}") from error
    try:
        out.write(context.applicationId.encode())
        out.close()
        yield
    finally:
        files.delete(path, False)
