"""Dense surrogate keys assigned in a global order without a single-task sort."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order_cols: Sequence[str], out_col: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... in the order of order_cols, which must be unique.

    A global row_number would sort everything in one task. Instead the rows are
    range-partitioned and sorted in parallel, each partition's size is counted, and a
    row's number is its position in its partition plus the sizes of all earlier
    partitions. The ranged rows are written once as a Parquet table in the shared
    checkpoint folder, which cuts the lineage: positions cannot shift if a task is
    recomputed after an executor is lost, and the input is computed only once.
    """
    spark = df.sparkSession
    # Both the sampling of ranges and the sort read the input.
    staged = df.persist(StorageLevel.DISK_ONLY)
    path = f"{checkpoint_dir(spark).rstrip('/')}/wardhouse/keys-{uuid.uuid4().hex}"
    (
        # Without a fixed count, adaptive execution sizes the ranges to the data (merging
        # only neighbouring ranges, so the order holds).
        (staged.repartitionByRange(partitions, *order_cols) if partitions else staged.repartitionByRange(*order_cols))
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .write.parquet(path)
    )
    staged.unpersist()
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
