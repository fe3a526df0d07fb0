"""Streaming scoring of requests with models that are trained once and kept beside the stream.

The first start trains the tiers and stores them below the stream's root; every later start loads them, so one
output never mixes two models. Coefficients, band medians and leverage terms enter the plan as literals. Repeated
request ids are dropped by the stream's own deduplication state, kept for every id, since no request may be dropped
for arriving late; it lives in RocksDB, so it may outgrow an executor's memory. Each micro-batch writes its scored
and rejected requests to a folder named by its id, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.plans.models import models_kept_in
from panelfit.plans.requests import rejected_in, scored_in, write_outcomes
from panelfit.plans.tiers import trained_models
from panelfit.session import new_shared_dir
from panelfit.sources.files import table_stream

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_scoring(spark: SparkSession, data_dir: str, requests_stream: DataFrame, root: str,
                  available_now: bool = True):
    """Start the scoring stream that writes below ``root``; returns the StreamingQuery."""
    models = models_kept_in(spark, f"{root}/models", lambda: trained_models(spark, data_dir))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(models, batch, f"{root}/outcomes/batch={batch_id:012d}", "overwrite")

    deduped = requests_stream.dropDuplicates(["request_id"])
    writer = deduped.writeStream.foreachBatch(score_batch).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STORE, before)


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every request that the stream has scored so far."""
    return scored_in(spark, f"{root}/outcomes")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every request that the stream has rejected so far, with its reasons."""
    return rejected_in(spark, f"{root}/outcomes")


def stream_score_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score the request table read as a stream; return every scored request."""
    root = root or new_shared_dir(spark, "scoring_stream")
    q = start_scoring(spark, data_dir, table_stream(spark, data_dir, "score_requests"), root)
    q.awaitTermination()
    return scored_rows(spark, root)
