"""Records that come late and input that doesn't parse: nothing is lost and no line fails a job."""

import tempfile

from pyspark.sql import functions as F

from panelfit.functions.text import strict_number
from panelfit.operators import clean
from panelfit.plans.intake import clean_panel
from panelfit.plans.merge import apply_monthly, current_from_batches
from panelfit.sources.tables import read_table


def test_a_month_applied_in_two_parts_equals_the_batch_job(spark, sf0001):
    records = read_table(spark, sf0001, "area_years")
    root = tempfile.mkdtemp(prefix="months-", dir="/tmp") + "/months"
    apply_monthly(records.where(F.pmod(F.xxhash64("record_id"), F.lit(2)) == 0), root)
    assert apply_monthly(records, root) and apply_monthly(records, root) == []
    got, want = current_from_batches(spark, root, read_table(spark, sf0001, "countries")), clean_panel(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_numbers_beyond_a_double_are_no_numbers(spark):
    df = spark.createDataFrame([("1e400",), ("-1e400",), ("1e3",), ("inf",)], "t string")
    assert [r[0] for r in df.select(strict_number(F.col("t"))).collect()] == [None, None, 1000.0, None]


def test_many_spellings_are_matched_like_few(spark, monkeypatch):
    rows = spark.createDataFrame([("Ulm",), (" ULM ",), ("Zöe",), ("zöe",), ("Nix",), ("",), (None,), ("Ulm",)], "Country string")
    names = {clean.nfc_fold(n): n for n in ("Ulm", "Zöe")}
    few = clean.matched_names(rows, "Country", names)
    monkeypatch.setattr(clean, "FEW_SPELLINGS", 2)
    many = clean.matched_names(rows, "Country", names)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect())) == sorted(
        [("Ulm", "Ulm"), (" ULM ", "Ulm"), ("Zöe", "Zöe"), ("zöe", "Zöe")])
