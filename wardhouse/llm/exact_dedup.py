"""Exact deduplication of texts that differ in white space at most.

Copies are combined in three steps, each of which compares the whole normalised text next to
its digest: within a task, among the tasks that share a salt, and over all salts. So a text
that makes up a third of all rows reaches its last step as a few rows. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32
WHITE_SPACE = " \t\n\x0b\x0c\r"

_LAST_ID = 2 ** 63 - 1


def normalized(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _decimal(n: int) -> Column:
    return F.lit(str(n)).cast("decimal(20,0)")


def _candidate(text: Column, doc_id: Column) -> Column:
    """A candidate to stay as one number, the greatest wins: its length, then how small its id
    is. There are 2 ** 64 ids, so they can't reach into the length."""
    length = F.char_length(F.coalesce(text, F.lit(""))).cast("decimal(12,0)")
    small = _decimal(_LAST_ID) - F.coalesce(doc_id, F.lit(_LAST_ID)).cast("decimal(20,0)")
    return (length * _decimal(2 ** 64) + small).cast("decimal(38,0)")


def _id_of(candidate: Column) -> Column:
    return F.nullif((_decimal(_LAST_ID) - candidate % _decimal(2 ** 64)).cast("long"), F.lit(_LAST_ID))


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    body = normalized(F.col(text))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), body.alias("body"),
                       F.sha2(body, 256).alias("digest"))


def _best_copies(docs: DataFrame, doc_id: str, text: str, salts: int = SALTS) -> DataFrame:
    """One row for each distinct normalised text: digest, check (a second hash and the length,
    to tell texts of one digest apart), best (see _candidate) and group_size."""
    rows = _keyed(docs, doc_id, text).select(
        "digest", "body", _candidate(F.col("text"), F.col("doc_id")).alias("best"),
        (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("digest", "salt", "body").agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("digest", "body").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    return groups.select("digest", _check("body"), "best", F.col("n").alias("group_size"))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """One row for each distinct normalised text: digest, check, keep_id and group_size."""
    return _best_copies(docs, doc_id, text, salts).select("digest", "check", _id_of(F.col("best")).alias("keep_id"), "group_size")


def _check(body: str | Column) -> Column:
    return F.struct(F.xxhash64(body).alias("hash"), F.octet_length(body).alias("bytes")).alias("check")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Texts are equal if they are the same without spaces, tabs and line breaks; null counts as
    empty. The longest original text of a group stays, then the smallest id. Rows that
    repeat the id that stays are all kept; a null id stays only where no other id could."""
    rows = _keyed(docs, doc_id, text).select("doc_id", "digest", _check("body"))
    # A group of very many copies is a hot key here; the join is of slim rows, and adaptive
    # execution splits it.
    return rows.join(copy_groups(docs, doc_id, text, salts), ["digest", "check"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of `docs` for each distinct text, with all its columns: the longest original
    text, then the smallest id. Of rows that repeat both, any one stays."""
    body = normalized(F.col(text))
    key = ["digest", "check", "best"]
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(body, 256).alias("digest"), _check(body),
                       _candidate(F.col(text), F.col(doc_id).cast("long")).alias("best"))
    # The join has dealt the rows by this key, so what repeats is dropped where it lies.
    return rows.join(_best_copies(docs, doc_id, text), key, "left_semi").dropDuplicates(key).select("doc.*")
