"""Global row numbers in sorted order without a single-partition window.

Rows are range-partitioned on the sort column and sorted within partitions;
each task numbers its rows, and per-partition counts (one small row per
partition) give the offsets.  Ties receive consecutive numbers.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.session import checkpoint_root


def _local_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = 0
    for b in batches:
        n = b.num_rows
        local = pa.array(np.arange(seen + 1, seen + n + 1, dtype=np.int64))
        seen += n
        yield pa.RecordBatch.from_arrays(list(b.columns) + [local], names=list(b.schema.names) + ["_local"])


def global_row_number(df: DataFrame, order_col: str, name: str = "i",
                      n_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row when sorted by ``order_col`` ascending."""
    spark = df.sparkSession
    parts = n_partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = (df.repartitionByRange(parts, F.col(order_col).asc())
               .sortWithinPartitions(F.col(order_col).asc())
               .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local", T.LongType())])
    # Stored, since a task that ran again could deal equal rows in another order.
    checkpoint_root(spark)
    numbered = ordered.mapInArrow(_local_numbers, schema).checkpoint()
    counts = sorted((r["_pid"], r["c"]) for r in numbered.groupBy("_pid").agg(F.max("_local").alias("c")).collect())
    offsets, acc = [], 0
    for pid, c in counts:
        offsets.append((pid, acc))
        acc += c
    off = spark.createDataFrame(offsets, "_pid int, _off long")
    return (numbered.join(F.broadcast(off), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_pid", "_off", "_local"))
