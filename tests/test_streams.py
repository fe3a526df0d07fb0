"""The streaming jobs give the batch jobs' rows, also across many micro-batches and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from panelfit.plans.intake import clean_panel
from panelfit.plans.merge import current_from_batches
from panelfit.plans.requests import rejected_requests, score_requests
from panelfit.sources.tables import read_table
from panelfit.streaming.merge import start_merge
from panelfit.streaming.scoring import rejected_rows, scored_rows, start_scoring


def _split_files(spark, df, n, folder):
    """Write a table as n files, later rows in later files, as appended arrivals would."""
    for i in range(n):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _stream(spark, folder, schema, files_per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{folder}/*")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_stream_with_restart(spark, sf0001):
    records = read_table(spark, sf0001, "area_years")
    base = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    staged = _split_files(spark, records, 4, f"{base}/staged")
    src, root = f"{base}/src", f"{base}/out"
    os.makedirs(src)
    for i in (0, 1):
        os.rename(f"{staged}/part{i}", f"{src}/part{i}")
    start_merge(spark, _stream(spark, src, records.schema), root).awaitTermination()
    for i in (2, 3):
        os.rename(f"{staged}/part{i}", f"{src}/part{i}")
    start_merge(spark, _stream(spark, src, records.schema), root).awaitTermination()
    got = current_from_batches(spark, f"{root}/table", read_table(spark, sf0001, "countries"))
    assert _same(got, clean_panel(spark, sf0001))


def test_scoring_stream_keeps_its_model_across_a_restart(spark, sf0001):
    requests = read_table(spark, sf0001, "score_requests")
    base = tempfile.mkdtemp(prefix="score-", dir="/tmp")
    staged = _split_files(spark, requests.unionByName(requests.limit(20)), 3, f"{base}/staged")
    src, root = f"{base}/src", f"{base}/out"
    os.makedirs(src)
    os.rename(f"{staged}/part0", f"{src}/part0")
    start_scoring(spark, sf0001, _stream(spark, src, requests.schema), root).awaitTermination()
    for i in (1, 2):
        os.rename(f"{staged}/part{i}", f"{src}/part{i}")
    # No panel to train on is left, so the restart can only score with the stored models.
    start_scoring(spark, f"{base}/nothing", _stream(spark, src, requests.schema), root).awaitTermination()
    got = scored_rows(spark, root)
    assert got.count() == got.select("request_id").distinct().count()
    assert _same(got, score_requests(spark, sf0001))
    assert _same(rejected_rows(spark, root), rejected_requests(spark, sf0001))
