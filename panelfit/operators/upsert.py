"""Latest records per key, kept as one folder for each batch of received records.

A batch's folder ``<root>/batch=<id>`` holds one row for each of its keys: the winning record, which has the
largest ordering fields, and the ids of all its records. Writing a batch again replaces its folder. The table is
the fold of all folders by one aggregate: the larger winner and the union of ids. So the order of batches doesn't
matter, and a batch that is written twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.sources.files import exists


@dataclass(frozen=True)
class LatestRecords:
    """Which columns name a key, put its records in order, identify a record, and are kept with it."""

    keys: Sequence[str]
    order: Sequence[str]
    record_id: str
    payload: Sequence[str]

    @property
    def fields(self) -> list[str]:
        return [*self.order, *[c for c in self.payload if c not in self.order]]

    def summary(self, records: DataFrame, *also: str) -> DataFrame:
        """Per key, and per value of ``also``: the winning record ``w`` and the distinct record ids ``ids``."""
        return records.groupBy(*also, *self.keys).agg(F.max(F.struct(*self.fields)).alias("w"),
                                                      F.array_sort(F.collect_set(self.record_id)).alias("ids"))

    def write_batch(self, records: DataFrame, root: str, batch: int) -> None:
        """Write one batch whole, in place of what an interrupted run may have left of it."""
        self.summary(records).write.mode("overwrite").parquet(f"{root}/batch={batch}")

    def write_batches(self, records: DataFrame, root: str, batch: Column) -> list[int]:
        """Write the batches that have gained records since they were last written; returns their ids.

        ``batch`` gives each record's batch; ``records`` must hold all records of a batch that gained any.
        """
        spark = records.sparkSession
        tagged = records.withColumn("batch", batch.cast("int")).where("batch is not null")
        counts = tagged.groupBy("batch").agg(F.count_distinct(self.record_id)).collect()
        held = {}
        if exists(spark, root):
            held = dict(tuple(r) for r in spark.read.parquet(root).groupBy("batch").agg(F.sum(F.size("ids"))).collect())
        grown = sorted(b for b, n in counts if held.get(b, 0) < n)
        if grown:
            # A few files for each batch, however many tasks there are.
            (self.summary(tagged.where(F.col("batch").isin(grown)), "batch").repartition("batch", F.pmod(F.xxhash64(*self.keys), F.lit(4)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(root))
        return grown

    def current(self, spark: SparkSession, root: str) -> DataFrame:
        """The winning record of each key without null parts, as received, with ``n_records``."""
        every = F.size(F.array_distinct(F.flatten(F.collect_list("ids"))))
        folded = spark.read.parquet(root).dropna(subset=list(self.keys)).groupBy(*self.keys).agg(F.max("w").alias("w"), every.alias("n_records"))
        return folded.select(*self.keys, *[F.col(f"w.{c}").alias(c) for c in self.fields], "n_records")

    def unplaced(self, spark: SparkSession, root: str) -> DataFrame:
        """The ids of records whose key has a null part, with the parts."""
        missing = " or ".join(f"{k} is null" for k in self.keys)
        return spark.read.parquet(root).where(missing).select(F.explode("ids").alias(self.record_id), *self.keys).distinct()
