"""What later records of a key changed in its figures."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.columns import utc_date


def figure_changes(records: DataFrame, keys: Sequence[str], received: str, record_id: str, figures: Mapping[str, Column]) -> DataFrame:
    """``keys, record_id, old_record_id, received, column_name, old_value, new_value``: each figure that a record revised.

    A key's records follow each other by time received, equal times by id, and each revises the one just before it.
    Null and a value differ; first records, repeats of a record and unchanged figures give no row.

    Records are compared within each month of arrival, and the first one of a month with the last one of the key's
    month before. So a key with very many records is dealt over many tasks.
    """
    record = F.struct(F.col(received).alias("at"), F.col(record_id).alias("id"), F.struct(*[c.cast("double").alias(name) for name, c in figures.items()]).alias("v"))
    rows = records.select(*keys, F.trunc(utc_date(F.col(received)), "month").alias("_month"), record.alias("_new"))
    in_month = Window.partitionBy(*keys, "_month").orderBy("_new.at", "_new.id")
    within = rows.withColumn("_old", F.lag("_new").over(in_month))
    months = rows.groupBy(*keys, "_month").agg(F.min("_new").alias("_new"), F.max("_new").alias("_last"))
    across = months.withColumn("_old", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_month"))).drop("_last")
    revised = within.unionByName(across).where("_old.id <> _new.id")
    each = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_old.v.{name}").alias("old_value"), F.col(f"_new.v.{name}").alias("new_value"))
                     for name in figures])
    return (revised.select(*keys, F.col("_new.id").alias(record_id), F.col("_old.id").alias(f"old_{record_id}"), F.col("_new.at").alias(received),
                           F.explode(each).alias("c"))
            .select(*keys, record_id, f"old_{record_id}", received, "c.*").where("not (old_value <=> new_value)"))
