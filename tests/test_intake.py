"""Upload parsing, request checks, the upsert table and the streams, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelfit.operators import clean
from panelfit.operators.clean import matched_names
from panelfit.operators.upsert import LatestRecords
from panelfit.plans import merge
from panelfit.plans.requests import validated

REGIONS = {"africa": "Africa", "asia": "Asia", "european union": "European Union"}

# A made-up upload: byte order mark, padded headers with '/', CRLF line ends,
# a quoted field with a comma and a doubled quote, NA and nan, one bad number,
# one line with too many fields, and no final line end.
BODY = ("﻿ Country ,Area,Region,Year,Life expectancy,Thinness ten/nineteen years\r\n"
        "\"Nix, \"\"Old\"\" Land\",Zone 1,Asia,2001,70.5,NA\r\n"
        "Ulm,Zone 2,Africa,2002,nan,3.5\r\n"
        "Ulm,Zone 3,Africa,2003,n/a,3.5\r\n"
        "Ulm,Zone 4,Africa,2004,60,1,2\r\n"
        "Ulm,Zone 5,Africa,2005,61.25,1e1")


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame([(7, "f.csv", "org-1", dt.datetime(2020, 1, 1), BODY)],
                                 "upload_id long, file_name string, uploader string, uploaded_at timestamp, body string")


REQ_SCHEMA = ("request_id long, received_at timestamp, channel string, consent string, share_ranges string, "
              "Year string, Region string, Country string, Schooling string, Economy_status_Developing string, "
              "GDP_per_capita string, Population_mln string, Adult_mortality string, Under_five_deaths string, "
              "Infant_deaths string, Incidents_HIV string, Alcohol_consumption string, BMI string, "
              "Adult_mortality_band string, Under_five_deaths_band string, Incidents_HIV_band string")


def _req(i, consent, share, year="2010", region=" asia ", school="9", econ=None, gdp=None, pop=None,
         am=None, u5=None, inf=None, hiv=None, alc=None, bmi=None, b1=None, b2=None, b3=None):
    return (i, dt.datetime(2016, 1, 1), "web", consent, share, year, region, None, school, econ, gdp, pop,
            am, u5, inf, hiv, alc, bmi, b1, b2, b3)


def test_request_validation(spark):
    rows = [
        _req(1, None, None, econ="1", gdp="1000"),
        _req(1, None, None, econ="1", gdp="1000"),
        _req(2, " YES", "no", econ="0", pop="3", am="150", u5="10", inf="0", hiv="0.1", alc="2", bmi="25"),
        _req(3, "n", "Y", pop="2", gdp="1,000", b1="3", b2="11", b3=" 10 "),
        _req(4, "maybe", None, region="Atlantis", econ="2", gdp="nan"),
    ]
    v = {r["request_id"]: r for r in validated(spark.createDataFrame(rows, REQ_SCHEMA), REGIONS).collect()}
    assert len(v) == 4
    assert v[1]["tier"] == "minimal" and v[1]["valid"] and v[1]["Region"] == "Asia"
    assert v[1]["Population_mln"] is None
    assert v[2]["tier"] == "full" and v[2]["reasons"] == ["out_of_domain:Infant_deaths"]
    assert v[3]["tier"] == "coarse"
    assert v[3]["reasons"] == ["bad_band:Under_five_deaths_band", "bad_number:GDP_per_capita"]
    assert v[3]["Incidents_HIV_band"] == 10
    assert v[4]["reasons"] == ["bad_consent", "bad_number:GDP_per_capita", "bad_region",
                               "out_of_domain:Economy_status_Developing"]


def _records(spark, rows):
    return spark.createDataFrame(rows, "record_id long, area_id long, Year int, v double, received_at timestamp")


def test_batches_in_any_order_and_number_give_one_table(spark, tmp_path):
    t = dt.datetime
    rows = [(1, 10, 2000, 1.0, t(2001, 1, 5)), (1, 10, 2000, 1.0, t(2001, 1, 5)),
            (2, 10, 2000, 2.0, t(2001, 3, 1)), (3, 10, 2000, 3.0, t(2001, 3, 1)),
            (4, 11, 2000, 4.0, t(2001, 2, 1)), (5, 11, None, 5.0, t(2001, 2, 1)),
            (6, 11, 2000, 6.0, t(2000, 12, 31))]
    recs = _records(spark, rows)
    month = (F.year("received_at") * 100 + F.month("received_at")).cast("int")
    latest = LatestRecords(("area_id", "Year"), ("received_at", "record_id"), "record_id", ("record_id", "v"))

    def table(root):
        return {(r["area_id"], r["Year"]): (r["record_id"], r["v"], r["n_records"]) for r in latest.current(spark, root).collect()}

    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    early = recs.where("received_at < '2001-02-15' and record_id <> 4")
    assert latest.write_batches(early, a, month) == [200012, 200101, 200102]
    assert table(a) == {(10, 2000): (1, 1.0, 1), (11, 2000): (6, 6.0, 1)}
    # February gained a record and March is new; the others aren't written again.
    assert latest.write_batches(recs, a, month) == [200102, 200103] and latest.write_batches(recs, a, month) == []
    for i, m in enumerate([200103, 200012, 200101, 200102, 200012]):
        latest.write_batch(recs.where(month == m), b, i)
        latest.write_batch(recs.where(month == m), b, i)
    assert table(a) == table(b) == {(10, 2000): (3, 3.0, 3), (11, 2000): (4, 4.0, 2)}
    assert [tuple(r) for r in latest.unplaced(spark, a).collect()] == [(5, 11, None)]


def test_spellings_of_the_merged_panel_need_no_fold(spark, sf0001, monkeypatch):
    seen = []

    def spellings(spelled, *others):
        seen.append(spelled._jdf.queryExecution().optimizedPlan().toString())
        return matched_names(spelled, *others)

    monkeypatch.setattr(clean, "matched_names", spellings)
    merge.merge_panel_updates(spark, sf0001)
    assert len(seen) == 1 and "Aggregate" not in seen[0]
