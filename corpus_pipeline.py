"""A training corpus from raw documents: filter by quality, drop copies, mask personal data, pack for training.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns the documents that it
keeps, with their columns unchanged; the last returns packed pieces. ``run`` stores every step's result in
the shared checkpoint folder and hands the stored table on. A row without ``doc_id`` leaves in the first
stage, since no later decision could name it; rows that repeat id and text stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.byte_bpe import default_ranks
from panelfit.llm.common import documents
from panelfit.llm.exact_dedup import find_exact_copies
from panelfit.llm.near_dedup import find_near_copies
from panelfit.llm.packing import pack_tokens, piece_digests
from panelfit.llm.personal_data import mask_personal_data
from panelfit.llm.quality import score_quality
from panelfit.session import new_shared_dir
from panelfit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's ``labels``."""
    accepted = score_quality(docs, read_table(spark, data_dir, "labels")).where("predicted = 1").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, the one with the smallest id."""
    return docs.join(find_exact_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return docs.join(find_near_copies(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` counted anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences."""
    return piece_digests(pack_tokens(docs, default_ranks()))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        stored = new_shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
