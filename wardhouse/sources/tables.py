"""Reading the raw extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse import schemas
from wardhouse.sources.csv_files import read_csv


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with the declared schema (never inferred)."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _typed(name: str, kind: T.DataType) -> Column:
    """A CSV field in its declared type; a value that doesn't fit, or whose decimals would be
    rounded, stops the job."""
    raw = F.col(f"`{name}`")
    value = raw.cast(kind)
    if isinstance(kind, T.DecimalType):
        exact = raw.cast(T.DecimalType(38, 12)) == value
        value = F.when(raw.isNull() | exact, value).otherwise(
            F.raise_error(F.concat(F.lit(f"{name} does not fit {kind.simpleString()}: "), raw)).cast(kind))
    return value.alias(name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the CSV files of one extract in `path`, each with a header line, in the declared
    types. Columns are found by name in any case. Quoted fields may hold line breaks, commas
    and doubled quotes; an empty field is NULL, a quoted empty one the empty string."""
    raw = read_csv(spark, path)
    return raw.select(*(_typed(f.name, f.dataType) for f in schemas.SOURCES[name].fields))


@dataclass(frozen=True)
class Sources:
    """The four extracts a warehouse load reads."""

    patients: DataFrame
    payers: DataFrame
    encounters: DataFrame
    procedures: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(*(read_table(spark, folder, n) for n in ("patients", "payers", "encounters", "procedures")))

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str) -> "Sources":
        """The extracts as CSV: `<folder>/<name>.csv`, each a file or a folder of files."""
        return cls(*(read_csv_table(spark, f"{folder.rstrip('/')}/{n}.csv", n)
                     for n in ("patients", "payers", "encounters", "procedures")))

    def stored(self, spark: SparkSession, folder: str) -> "Sources":
        """The extracts written to a new `folder` as Parquet and read from there. A load reads them
        several times; CSV would be parsed each time."""
        for name in ("patients", "payers", "encounters", "procedures"):
            getattr(self, name).write.parquet(f"{folder.rstrip('/')}/{name}.parquet", compression="zstd")
        return Sources.read(spark, folder)
