"""The web page's data load as one long table, computed together from the shared panel and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.plans.inference import interval_width
from panelfit.plans.intake import table_overview
from panelfit.plans.panel import panel
from panelfit.plans.profile import describe_columns
from panelfit.plans.tiers import example_report, parity_table

OVERVIEW_SCHEMA = "section string, item string, metric string, value double"


def app_overview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provenance, column statistics, split sizes, parity points, example rows and interval width.

    One long table (section, item, metric, value) so a page can be filled
    from a single result; every part reuses the shared panel and trained models.
    """
    p = panel(spark, data_dir)
    ov = table_overview(spark, data_dir)
    prov = ov.select(F.lit("provenance").alias("section"), F.lit("panel").alias("item"),
                     F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                         for c in ov.columns])).alias("m")).select("section", "item", "m.*")
    stats_cols = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    desc = describe_columns(spark, data_dir)
    stats = desc.select(F.lit("column_statistics").alias("section"), F.col("column_name").alias("item"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                            for c in stats_cols])).alias("m")).select("section", "item", "m.*")
    split = p.current.groupBy(F.when(F.col("is_test"), "test").otherwise("train").alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("split_sizes").alias("section"), "item", F.lit("rows").alias("metric"), "value")
    parity = parity_table(spark, data_dir).select(
        F.lit("parity").alias("section"), F.concat_ws("|", "area_id", "Year").alias("item"),
        F.explode(F.array(F.struct(F.lit("actual").alias("metric"), F.col("actual").alias("value")),
                          F.struct(F.lit("predicted").alias("metric"), F.col("predicted").alias("value")))).alias("m")
    ).select("section", "item", "m.*")
    ex = example_report(spark, data_dir)
    ex_cols = ["actual", "full", "minimal", "miss_full", "miss_minimal"]
    examples = ex.select(F.lit("examples").alias("section"), F.col("area_id").cast("string").alias("item"),
                         F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value"))
                                             for c in ex_cols])).alias("m")).select("section", "item", "m.*")
    iw = interval_width(spark, data_dir).select(
        F.lit("interval").alias("section"), F.lit("full").alias("item"), F.lit("mean_half_width").alias("metric"),
        F.col("mean_half_width").alias("value"))
    return prov.unionByName(stats).unionByName(split).unionByName(parity).unionByName(examples).unionByName(iw)
