"""Helpers shared by the corpus operators: reading tables, durable cuts in the lineage, hot-key joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.session import checkpoint_root
from panelfit.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def durable(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remainder(id_column: str, of: int) -> Column:
    """crc32 of an id written as text, modulo ``of``: a split that no run or partitioning changes."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % of


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until the table has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def with_group(df: DataFrame, keys: list[str], id_column: str, keep: str, size: str, salts: int = 64) -> DataFrame:
    """Add to each row the smallest id and the row count of its group of equal keys.

    Counts are summed per key and salt first, and the totals are joined back on key and salt, so a
    group that holds a large share of all rows is spread over ``salts`` tasks. Rows with a null key
    are groups of one.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_column), F.lit(salts)).cast("int"))
    partial = salted.groupBy(*keys, "_salt").agg(F.min(id_column).alias("_least"), F.count(F.lit(1)).alias("_rows"))
    totals = (partial.groupBy(*keys)
              .agg(F.min("_least").alias(keep), F.sum("_rows").alias(size), F.collect_set("_salt").alias("_salts"))
              .where(F.col(size) > 1).withColumn("_salt", F.explode("_salts")).drop("_salts"))
    return (salted.join(totals, [*keys, "_salt"], "left").drop("_salt")
            .withColumn(keep, F.coalesce(keep, id_column)).withColumn(size, F.coalesce(size, F.lit(1))))


def lookup(df: DataFrame, table: DataFrame, key: str, id_column: str, salts: int = 16) -> DataFrame:
    """Left join with a table that has each key once, repeated ``salts`` times so that no key's rows meet in one task."""
    spread = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_column), F.lit(salts)).cast("int"))
    return salted.join(spread, [key, "_salt"], "left").drop("_salt")


def leading(df: DataFrame, keys: list[str], order: list[Column], most: int, id_column: str, salts: int = 64) -> DataFrame:
    """The first ``most`` rows of each key with their ``rank``; each key's rows are first cut down in ``salts`` tasks."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_column), F.lit(salts)))
    for within in ([*keys, "_salt"], keys):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= most)
    return salted.drop("_salt")


def summed_arrays(partials: DataFrame, column: str, tasks: int = 16) -> np.ndarray | None:
    """The sum of equally long float64 arrays held as binary, one for each task; None without rows.

    A first round of tasks adds them up, so the driver gets ``tasks`` arrays however many there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for one in batch.column(0):
                values = np.frombuffer(one.as_py())
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], [column])

    rows = partials.select(column).repartition(tasks).mapInArrow(add, f"{column} binary").collect()
    return sum(np.frombuffer(r[0]) for r in rows) if rows else None
