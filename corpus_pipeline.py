"""Prepares a training corpus from raw documents in five stages.

Each stage takes (spark, docs, data_dir), works on all that the one before has kept, and returns
the documents to go on with; the last one returns their places in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.contamination import find_passages, is_contaminated
from wattframe.llm.ngram_join import similar_groups
from wattframe.llm.sharding import shard_documents
from wattframe.llm.source_mixing import mixed
from wattframe.llm.storage import saved
from wattframe.llm.toxicity import toxicity_scores
from wattframe.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, ``_row``. They are stored, so that a row keeps its number."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The texts, with row numbers as ids: ids can be missing or repeated."""
    return numbered.select(F.col("_row").alias("doc_id"), "text")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for the rows whose numbers are the ``doc_id`` of ``rejected``."""
    rows = saved(rejected.select(F.col("doc_id").alias("_row")), "rejected")
    return numbered.join(rows, "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic; learns from the labelled ones among ``docs``."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    numbered = _numbered(docs)
    return _without(numbered, toxicity_scores(_by_row(numbered), labels, labelled_docs=numbered).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles.

    It is one with the smallest id; a missing id counts as the largest.
    """
    numbered = _numbered(docs)
    groups = similar_groups(_by_row(numbered), words=5, percent=80)
    # Only groups of several rows need the ids of their documents.
    several = saved(groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id"), "groups")
    members = groups.join(several, "component_id").join(numbered.select(F.col("_row").alias("doc_id"), F.col("doc_id").alias("id")), "doc_id")
    members = saved(members.select("component_id", "doc_id", F.struct(F.col("id").isNull(), "id", "doc_id").alias("place")), "members")
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    return _without(numbered, members.join(first, "component_id").where(F.col("doc_id") != F.col("first.doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that benchmark passages make up a twentieth of."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    numbered = _numbered(docs)
    return _without(numbered, find_passages(_by_row(numbered), benchmark).where(is_contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that each source has its target share of words."""
    return mixed(docs).select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deals the corpus into shards of equal bytes; copies of a text share one."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
