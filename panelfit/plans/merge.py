"""Incremental upkeep of the current panel: monthly batches upserted into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit import presets as P
from panelfit.functions.columns import utc_date
from panelfit.operators.clean import finish_current
from panelfit.operators.upsert import LatestRecords
from panelfit.plans.panel import CURRENT_COLUMNS
from panelfit.session import new_shared_dir
from panelfit.sources.tables import read_table

#: How received records become current ones.
PANEL = LatestRecords(P.KEY, ("received_at", "record_id"), "record_id", ("record_id", "Area", "Country", "Region", *P.FIGURES))


def current_from_batches(spark: SparkSession, root: str, countries: DataFrame) -> DataFrame:
    """The current panel over all batches below ``root``, cleaned exactly as the batch clean-up does."""
    cleaned = finish_current(PANEL.current(spark, root), countries, figures=P.FIGURES, int_figures=P.INT_FIGURES,
                             zero_invalid=P.ZERO_INVALID, spelled=spark.read.parquet(root).select("w.Country"))
    return cleaned.select(*CURRENT_COLUMNS)


def apply_monthly(records: DataFrame, root: str) -> list[int]:
    """Write one batch for each calendar month of arrival, in UTC, that has gained records; returns them as yyyymm."""
    day = utc_date(F.col("received_at"))
    return PANEL.write_batches(records, root, F.year(day) * 100 + F.month(day))


def merge_panel_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert each month's received records into the current panel table, then return the table.

    Running again with the same ``root`` writes only the months in which records have arrived since.
    """
    root = root or f"{new_shared_dir(spark, 'panel_table')}/months"
    apply_monthly(read_table(spark, data_dir, "area_years"), root)
    return current_from_batches(spark, root, read_table(spark, data_dir, "countries"))
