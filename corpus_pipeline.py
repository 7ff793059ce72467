"""From raw documents to shuffled training shards, stage by stage.

    from corpus_pipeline import run
    shards = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.llm import stages
from surveylake.llm.tables import stored
from surveylake.session import read_table

STAGES = [
    ("known_languages", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("benchmark_passages", stages.drop_benchmark_passages),
    ("source_mix", stages.mix_sources),
    ("shards", stages.write_order),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next one reads it."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name)
    return documents
