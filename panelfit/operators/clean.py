"""Intake clean-up of received panel records into one current row per key.

Records arrive repeated, revised, late and in no order.  The current row of a
key is the record with the latest ``received_at`` (ties to the larger
``record_id``), chosen with one partial aggregate: ``max`` of a struct that
leads with the ordering fields, so a key with very many records still shuffles
one row per partition.  Values are then checked row by row and names are
matched to the canonical list of countries, which is a fixed dimension table.
"""

from __future__ import annotations

import unicodedata
from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.functions.columns import texts_where
from panelfit.functions.text import trim_space


def nfc_fold(text: str | None) -> str | None:
    """Matching key of a name: outer white space trimmed, Unicode NFC, lower case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).lower()


#: Spellings of names that the driver matches and sends to every task; more are matched in tasks and joined by a shuffle.
FEW_SPELLINGS = 50_000


def matched_names(spelled: DataFrame, column: str, names: dict[str, str]) -> DataFrame:
    """``column, canonical`` for the distinct spellings in a column that stand for one of ``names``.

    ``names`` maps matching keys to canonical spellings. A few spellings come back marked for broadcasting.
    """
    distinct = spelled.select(column).where(F.col(column).isNotNull()).distinct()
    few = [r[0] for r in distinct.limit(FEW_SPELLINGS + 1).collect()]
    if len(few) <= FEW_SPELLINGS:
        known = [(text, names[nfc_fold(text)]) for text in few if nfc_fold(text) in names]
        return F.broadcast(spelled.sparkSession.createDataFrame(known, f"`{column}` string, canonical string"))

    @F.pandas_udf(T.StringType())
    def canonical(s: pd.Series) -> pd.Series:
        return s.map(lambda text: names.get(nfc_fold(text)))

    return distinct.select(column, canonical(column).alias("canonical")).where("canonical is not null")


def canonical_names(countries: DataFrame, country_col: str = "Country",
                    region_col: str = "Region") -> tuple[dict[str, str], dict[str, str]]:
    """Lookup maps (matching key -> canonical spelling) for regions and countries.

    The countries table is a fixed list that doesn't grow with the panel.
    """
    rows = countries.select(country_col, region_col).collect()
    regions = {r[region_col].strip().lower(): r[region_col] for r in rows if r[region_col] is not None}
    names = {nfc_fold(r[country_col]): r[country_col] for r in rows if r[country_col] is not None}
    return regions, names


def literal_map(d: dict[str, str]) -> Column:
    items = []
    for k in sorted(d):
        items += [F.lit(k), F.lit(d[k])]
    return F.create_map(*items) if items else F.create_map().cast("map<string,string>")


def latest_per_key(records: DataFrame, keys: Sequence[str], order: Sequence[str],
                   record_id: str, payload: Sequence[str]) -> DataFrame:
    """Winning record per key (largest ``order`` tuple) and the count of distinct records."""
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    agg = records.groupBy(*keys).agg(F.max(ordered).alias("_w"),
                                     F.size(F.collect_set(record_id)).alias("n_records"))
    fields = list(order) + [c for c in payload if c not in order]
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in fields], "n_records")


def value_checks(figures: Sequence[str], int_figures: Sequence[str],
                 zero_invalid: Sequence[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    """Cleaned figure expressions, and the issues they raise with their conditions.

    NaN becomes null silently; a negative or infinite value, or zero where a
    log will be taken, becomes null and raises ``bad_value:<column>``.
    """
    cleaned, issues = {}, {}
    for c in figures:
        raw = F.col(c)
        d = raw.cast("double")
        nan = F.isnan(d) if c not in int_figures else F.lit(False)
        bad = (d < 0) | (F.abs(d) == F.lit(float("inf")))
        if c in zero_invalid:
            bad = bad | (d == 0)
        bad = F.coalesce(bad & ~nan, F.lit(False))
        if c in int_figures:
            cleaned[c] = F.when(~bad, raw.cast("int"))
        else:
            cleaned[c] = F.when(~bad & ~nan, d)
        issues[f"bad_value:{c}"] = bad
    return cleaned, issues


def clean_records(records: DataFrame, countries: DataFrame, *, keys: Sequence[str],
                  order: Sequence[str], record_id: str, figures: Sequence[str],
                  int_figures: Sequence[str], zero_invalid: Sequence[str],
                  text_cols: Sequence[str], period: str) -> tuple[DataFrame, DataFrame]:
    """(current, quarantine) from raw records.

    ``current`` holds one row per key with the winner's columns, cleaned values,
    canonical ``Region`` and ``Country`` (null when unknown), ``n_records``,
    sorted distinct ``issues`` and ``Region_level`` (canonical region, or the
    trimmed stored text when unknown).  ``quarantine`` holds distinct records
    whose period is null, with reason ``null_<period>``.
    """
    quarantine = (records.where(F.col(period).isNull())
                  .select(record_id, *[c for c in keys if c != period])
                  .dropDuplicates([record_id])
                  .withColumn("reason", F.lit(f"null_{period.lower()}")))
    valid = records.where(F.col(period).isNotNull())
    payload = [record_id, *text_cols, *figures]
    current = latest_per_key(valid, keys, order, record_id, payload)
    return finish_current(current, countries, figures=figures, int_figures=int_figures,
                          zero_invalid=zero_invalid, spelled=records), quarantine


def finish_current(current: DataFrame, countries: DataFrame, *, figures: Sequence[str],
                   int_figures: Sequence[str], zero_invalid: Sequence[str],
                   spelled: DataFrame | None = None) -> DataFrame:
    """Value checks and name matching, row by row.

    ``spelled`` is a table with all spellings of ``Country`` that occur, if one is cheaper to read than ``current``.
    """
    regions, names = canonical_names(countries)
    cleaned, issues = value_checks(figures, int_figures, zero_invalid)
    region_key = F.lower(trim_space(F.col("Region")))
    region_canon = literal_map(regions)[region_key]
    known = matched_names(current if spelled is None else spelled, "Country", names)
    with_country = current.join(known.withColumnRenamed("canonical", "_canonical"), "Country", "left")
    country_canon = F.col("_canonical")
    issues |= {"unknown_region": region_canon.isNull(), "unknown_country": country_canon.isNull()}
    others = [c for c in current.columns if c not in {*figures, "Region", "Country"}]
    return with_country.select(
        *others,
        country_canon.alias("Country"),
        region_canon.alias("Region"),
        F.coalesce(region_canon, trim_space(F.col("Region"))).alias("Region_level"),
        *[cleaned[c].alias(c) for c in figures],
        texts_where(issues).alias("issues"),
    )
