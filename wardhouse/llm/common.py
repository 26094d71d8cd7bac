"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardhouse.session import scratch_root

FOLDS = 5
_SHARES = 1 << 30


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df once as Parquet in the shared checkpoint folder and read it back: cuts the
    lineage and survives the loss of executors."""
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """df as a Parquet table in the shared checkpoint folder, which goes at the end of the block.
    What is made from it must be written or checkpointed within the block."""
    spark = df.sparkSession
    path = scratch_root(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from, chosen by the
    CRC-32 of the id. Rows without an id are held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All rows if there are at most `size`, else about `size` of them, chosen by a hash of
    the key and so the same ones on every run. Only for fitting models."""
    n = rows.count()
    if n <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_SHARES)) < int(_SHARES * size / n))


def text_rows(batches: Iterator[pa.RecordBatch], size: int = 512) -> Iterator[tuple[list, list[bytes]]]:
    """Slices of (ids, texts as UTF-8 bytes) of batches whose first two columns are an id
    and a binary text; small slices bound the memory that long texts take."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def text_bytes(column: str = "text") -> Column:
    return F.col(column).cast("binary").alias("text")


def arrow_type(df: DataFrame, column: str) -> tuple[pa.DataType, str]:
    """A column's type for Arrow and for a schema string."""
    kind = df.schema[column].dataType
    return to_arrow_type(kind), kind.simpleString()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names on this worker."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
