"""Stages that turn a raw text collection into shuffled training shards.

Every stage is ``stage(spark, documents, tables_dir) -> DataFrame``.  It works on all rows
of ``documents`` and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm import dart_minhash, language_id, mixing, sharding, winnowing
from surveylake.session import read_table

# A text of this many characters that is still unlike every language is not prose.
JUDGED_FROM = 500
LEAST_SIMILARITY = 0.15
SHARDS = 8


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id and text are not among ``rejected`` (``doc_id``, ``text_hash``)."""
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("rejected_id")) & (F.xxhash64("row.text") == F.col("rejected_hash"))
    return documents.select(F.struct("*").alias("row")).join(rejected, same, "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and longer texts that resemble no language; prototypes come from the labelled ones."""
    found = language_id.identify(F.col("row.text"), language_id.fit_prototypes(documents))
    known = (F.col("found.lang") != language_id.UNKNOWN) & (
        (F.length("row.text") < JUDGED_FROM) | (F.col("found.score") >= LEAST_SIMILARITY)
    )
    return documents.select(F.struct("*").alias("row")).withColumn("found", found).where(known).select("row.*")


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates, and one row where id and text repeat."""
    classes = dart_minhash.near_duplicates(documents)
    single = _without(documents, classes.where(~F.col("kept")))
    repeated = classes.groupBy("doc_id", "text_hash").count().where("count > 1")
    others = _without(single, repeated)
    # Rows that differ in other columns only: any one of them will do.
    again = single.join(
        repeated.select(F.col("doc_id").alias("again_id"), F.col("text_hash").alias("again_hash")),
        F.col("doc_id").eqNullSafe(F.col("again_id")) & (F.xxhash64("text") == F.col("again_hash")),
        "left_semi",
    )
    return others.unionByName(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Items too short for a full window, such as one-word answers, also stand in clean texts:
    they count only where they make up most of the text.
    """
    items = read_table(spark, tables_dir, "benchmark")
    short = F.size(winnowing.words(F.col("text"))) < winnowing.WINDOW
    rejected = winnowing.find_passages(documents, items.where(~short)).where("n_hit > 0")
    if not items.where(short).isEmpty():
        rejected = rejected.union(winnowing.find_passages(documents, items.where(short)).where("2 * n_hit > n_words"))
    return _without(documents, rejected)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources to their target weights: documents are left out, or repeated as rows."""
    mixed = mixing.mix(documents).where("times > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "times")).alias("time")).select("row.*")


def write_order(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle all rows into shards; ``shard`` and ``slot`` give the place of each ``document``."""
    return sharding.shuffle_into_shards(documents, SHARDS).select(F.col("row").alias("document"), "shard", "slot")
