"""How far groups of values lie from a reference distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators.quantiles import rank_counts


def distribution_distances(values: DataFrame, reference: DataFrame, group: str, name: str = "column_name", value: str = "value") -> DataFrame:
    """``group, name, n, distance, share_outside`` for the values of each group and column.

    ``distance`` is the largest difference, over all x, between the shares of values up to x in the group and in the
    reference (the two-sample Kolmogorov-Smirnov statistic). ``share_outside`` is the share of the group's values beyond the
    reference's range. Both are null where the reference has no value. Neither table may hold null values.

    Only distinct values are ranked, in range partitions. The difference is largest at a value of the group or just before one.
    """
    counts = values.groupBy(name, group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    own, sizes = rank_counts(counts, [name, group], [value])
    own = own.select(name, group, value, F.col("_cnt").alias("_n"), F.col("_start").alias("_before"), F.col("_end").alias("_up_to"))
    both = (reference.select(name, value, F.lit(1).alias("_one")).unionByName(own.select(name, value, F.lit(0).alias("_one")))
            .groupBy(name, value).agg(F.sum("_one").alias("_cnt")))
    ranked, known = rank_counts(both, [name], [value])
    spark = values.sparkSession
    # One row for each column, and one for each column and group: as small as the result.
    totals = spark.createDataFrame([(*key, n, known.get(key[:1], 0)) for key, n in sizes.items()],
                                   f"`{name}` string, `{group}` {values.schema[group].dataType.simpleString()}, _own long, _all long")
    gap = F.greatest(F.abs(F.col("_up_to") / F.col("_own") - F.col("_end") / F.col("_all")),
                     F.abs(F.col("_before") / F.col("_own") - F.col("_start") / F.col("_all")))
    outside = F.when((F.col("_end") == 0) | (F.col("_start") == F.col("_all")), F.col("_n")).otherwise(0)
    placed = own.join(ranked.select(name, value, "_start", "_end"), [name, value]).join(F.broadcast(totals), [name, group])
    return (placed.select(group, name, "_n", "_all", F.when(F.col("_all") > 0, gap).alias("_gap"), outside.alias("_out"))
            .groupBy(group, name).agg(F.sum("_n").alias("n"), F.max("_gap").alias("distance"),
                                      F.when(F.max("_all") > 0, F.sum("_out") / F.sum("_n")).alias("share_outside")))
