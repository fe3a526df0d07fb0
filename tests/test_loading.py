"""Panels from CSV files, from uploads and as of a month, and changed tables, on made-up rows and against plain Python."""

import datetime as dt
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql.types import StructType
from panelfit.plans import inference, intake, tiers
from panelfit.plans.panel import panel
from panelfit.sources.tables import read_csv, read_table, write_csv

ODD_TEXTS = [None, "", " ", "\n", "a,b", 'q"q', '"', '""', "back\\slash", "\\", '\\"', "line\nbreak", "re\rturn", "both\r\nends", " led", "trailed ",
             "é 漢 \U0001f600", "#x", "NaN", "null", "NA", "a\tb", "ends\\"]


def test_csv_files_give_every_value_back(spark, tmp_path):
    chance = random.Random(1)
    rows = [(i, t, chance.random() * 10.0 ** chance.randint(-300, 300) if i % 4 else None, i % 3 or None) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "id long, `Thinness ten/nineteen years` string, v double, n int").repartition(3)
    write_csv(df.toDF(*[f" {c} " for c in df.columns]), str(tmp_path / "files"))
    schema = StructType.fromDDL("n int, Thinness_ten_nineteen_years string, v double, id long, missing double")
    got = {r.id: (r.id, r[1], r.v, r.n) for r in read_csv(spark, str(tmp_path / "files"), schema).collect()}
    assert got == {r[0]: r for r in rows}


def test_csv_columns_are_found_by_name_in_each_file(spark, tmp_path):
    # Made-up files: a byte order mark, another order of columns, an empty file and one with a header only.
    for name, text in {"a.csv": "﻿Year, Life expectancy ,Area\n2001,70.5,x\n", "b.csv": "Area,extra,Year\r\n\"y, z\",1,2002\r\n", "c.csv": "", "d.csv": "Year\n"}.items():
        (tmp_path / name).write_bytes(text.encode())
    schema = StructType.fromDDL("Area string, Year int, Life_expectancy double")
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect())) == [("x", 2001, 70.5), ("y, z", 2002, None)]
    (tmp_path / "e.csv").write_text("Year,Area\ntwo,x\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_csv(spark, str(tmp_path), schema).collect()
    (tmp_path / "e.csv").write_text("Life expectancy,Life_expectancy\n1,2\n")
    with pytest.raises(ValueError, match="Life_expectancy"):
        read_csv(spark, str(tmp_path), schema)


def test_panel_csv_equals_the_current_panel(spark, sf0001, tmp_path):
    want = intake.clean_panel(spark, sf0001).drop("record_id", "received_at", "n_records", "issues")
    write_csv(want.toDF(*[f" {c.replace('_', ' ')} " for c in want.columns]), str(tmp_path / "panel"))
    got = intake.read_panel_csv(spark, str(tmp_path / "panel"))
    assert got.columns == want.columns and got.count() == want.count() and got.exceptAll(want).count() == 0


def _table(rows, path):
    rows.coalesce(1).write.mode("overwrite").parquet(str(path))


def test_panel_as_of_a_month_ignores_later_records(spark, sf0001, tmp_path):
    countries, records = (read_table(spark, sf0001, t) for t in ("countries", "area_years"))
    _table(countries, tmp_path / "countries.parquet")
    _table(records.where("received_at < timestamp'2011-01-01 00:00:00'"), tmp_path / "area_years.parquet")
    want = intake.clean_panel(spark, str(tmp_path))
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = intake.panel_as_of(spark, sf0001, "2010-12")
            assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    last = intake.panel_as_of(spark, sf0001, "2999-12")
    assert last.exceptAll(intake.clean_panel(spark, sf0001)).count() == 0 and last.count() > want.count()


def test_a_changed_table_is_noticed_within_a_session(spark, sf0001, tmp_path):
    countries, records = (read_table(spark, sf0001, t) for t in ("countries", "area_years"))
    _table(countries, tmp_path / "countries.parquet")
    _table(records.where("Year < 2005"), tmp_path / "area_years.parquet")
    first = panel(spark, str(tmp_path))
    assert tiers.tier_ladder(spark, str(tmp_path)).count() == 3 and panel(spark, str(tmp_path) + "/") is first
    years = intake.table_overview(spark, str(tmp_path)).first().year_max
    _table(records, tmp_path / "area_years.parquet")
    assert panel(spark, str(tmp_path)) is not first
    assert years == 2004 and intake.table_overview(spark, str(tmp_path)).first().year_max == 2015


def test_density_is_summed_over_distinct_values(spark):
    values = [50.0, 60.0, 60.0, 71.5, None, float("nan")] * 40
    df = spark.createDataFrame([(v,) for v in values], "y double").repartition(4)
    x = np.array([v for v in values if v is not None and v == v])
    width = x.std(ddof=1) * len(x) ** -0.2
    got = inference.gaussian_density(df, "y", 30).orderBy("point").toPandas()
    want = np.exp(-(((got["x"].values[:, None] - x) / width) ** 2) / 2).sum(1) / (len(x) * width * np.sqrt(2 * np.pi))
    assert got["density"].values == pytest.approx(want) and got["x"].iloc[[0, -1]].tolist() == [50.0, 71.5]
    assert inference.gaussian_density(df.where("y > 99"), "y").count() == 0
    assert [r.density for r in inference.gaussian_density(df.where("y = 60"), "y", 2).collect()] == [None, None]
