"""Reading large CSV files in many tasks, also where fields hold line breaks.

Spark's own reader gives such a file to one task. Here every task reads one block of a file, line
by line. Whether a line break ends a record depends on the quotes before it: after an odd number
of them, the text is inside a field. So the quotes of each block are counted first, and their
parity is carried forward to the block after. Only the few records that reach over the end of a
block are put together from several tasks; all other text stays where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# An unquoted empty field is NULL, a quoted one the empty string. nullValue is what the parser puts
# for an unquoted empty field; no field can hold it.
OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "maxCharsPerColumn": "-1", "mode": "FAILFAST"}
_PARTS = "file string, block long, header boolean, opens boolean, closes boolean, record string"
_PART_NAMES = [c.split()[0] for c in _PARTS.split(", ")]


class _Block:
    """Turns the lines of one block into records. A record that began in an earlier block doesn't
    open here, one that goes on in the next doesn't close here."""

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start, self.inside = file, start, inside
        self.first = start == 0  # the first record of a file is its header
        self.opens, self.pending = not inside, []

    def _batch(self, opens: list[bool], closes: list[bool], records) -> pa.RecordBatch:
        header = [self.first] + [False] * (len(records) - 1)
        self.first = False
        return pa.record_batch([pa.array([self.file] * len(records)), pa.array([self.start] * len(records)), pa.array(header),
                                pa.array(opens), pa.array(closes), pa.array(records, pa.string())], _PART_NAMES)

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        after = (self.inside + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))) % 2 == 1
        before = np.concatenate([[self.inside], after[:-1]])
        if not before.any() and not after.any():  # no line break within a field
            yield self._batch([True] * len(lines), [True] * len(lines), lines)
            return
        self.inside = bool(after[-1])
        opens, records = [], []
        for line, goes_on in zip(lines.to_pylist(), after):
            self.pending.append(line)
            if not goes_on:
                opens.append(self.opens)
                records.append("\n".join(self.pending))
                self.opens, self.pending = True, []
        if records:
            yield self._batch(opens, [True] * len(records), records)

    def end(self) -> Iterator[pa.RecordBatch]:
        if self.pending:
            yield self._batch([self.opens], [False], ["\n".join(self.pending)])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = None
    for batch in batches:
        files, starts, inside, lines = (batch.column(k) for k in range(4))
        key = list(zip(files.to_pylist(), starts.to_pylist()))
        cuts = [0, *(k for k in range(1, len(key)) if key[k] != key[k - 1]), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if block is None or (block.file, block.start) != key[a]:
                if block is not None:
                    yield from block.end()
                block = _Block(*key[a], inside[a].as_py())
            yield from block.add(lines.slice(a, b - a))
    if block is not None:
        yield from block.end()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """header and record of every record of the CSV files in `path`. Quotes must stand around a field,
    or doubled inside a quoted one."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length(F.regexp_replace("line", '[^"]', ""))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.withColumn("earlier", F.sum("quotes").over(earlier)).where("earlier % 2 = 1").select("file", "block", F.lit(True).alias("inside"))
    # At most one short row for each task that reads.
    placed = lines.join(F.broadcast(inside), ["file", "block"], "left").select("file", "block", F.coalesce("inside", F.lit(False)).alias("inside"), "line")
    parts = placed.mapInArrow(_records, _PARTS)
    split = parts.where("not (opens and closes)")
    record = F.count_if("opens").over(Window.partitionBy("file").orderBy("block", "opens"))
    joined = split.withColumn("n", record).groupBy("file", "n").agg(
        F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("block", "opens", "record"))).alias("parts")).select(
        "header", F.array_join("parts.record", "\n").alias("record"))
    return parts.where("opens and closes").select("header", "record").unionByName(joined)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of CSV files with one header line each, all columns as text."""
    names = spark.read.csv(path, header=True, multiLine=True, **OPTIONS).columns
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    # Lines may end in a carriage return too; those within fields are part of the value.
    ended = csv_records(spark, path).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    return ended.where(~F.col("header") & (F.col("record") != "")).select(F.from_csv("record", schema, OPTIONS).alias("row")).select("row.*")
