"""Jobs over the text tables: ``job(spark, tables_dir) -> DataFrame``.

Each job applies one operator of this package, with its production parameters,
to a whole table and returns a narrow result per document or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm import (
    collision_join,
    collocations,
    dart_minhash,
    language_id,
    license_scan,
    license_templates,
    line_runs,
    mixing,
    periodic_runs,
    repeated_spans,
    sharding,
    token_counts,
    toxicity,
    winnowing,
)
from surveylake.session import read_table

TOXIC_FROM = 0.7


def held_out() -> Column:
    """Whether a document is kept from training, by its id alone; a null id is not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words of them, and from how many items."""
    found = winnowing.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over eight shards of equal row counts."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(documents, 8).select(
        "row.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of every document, sources weighted 3, 1, 2 in turn over one and a half epochs."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many of them ten or more documents share, and a digest of what stays."""
    cleaned = line_runs.drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "row.doc_id",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_dropped").cast("bigint").alias("n_dropped"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    models = toxicity.fit(documents.where(~held_out()), labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), models).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    prototypes = language_id.fit_prototypes(documents.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), language_id.identify(F.col("text"), prototypes).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the piece vocabulary of ``TOKENIZER_DIR``, and characters per token."""
    documents = read_table(spark, tables_dir, "documents")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
        token_counts.count_tokens(F.col("text"), token_counts.read_vocabulary()).alias("n_tokens"),
    )
    return counted.withColumn("chars_per_token", F.try_divide("n_chars", "n_tokens"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others: links, component, and the one vector kept of each."""
    linked = collision_join.link_vectors(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and whether it is the one to keep."""
    classes = dart_minhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage of 100 bytes or more, and a digest of the others."""
    cleaned = repeated_spans.drop_repeated_spans(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or quotes, and where it names the common ones."""
    found = license_scan.find_wordings(read_table(spark, tables_dir, "documents"), license_templates.PHRASES, license_templates.TEMPLATES)
    named = F.filter("spans", lambda s: s.phrase)

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s.start)).cast("bigint").alias("first_word"),
        F.array_max(F.transform(named, lambda s: s.start)).cast("bigint").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"),
    )


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most, among those of 100 or more occurrences."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))


def repeated_words(documents: DataFrame) -> DataFrame:
    """Stretches of periodic words per document, the one of most periods, and digests of all of them and of what stays."""
    found = periodic_runs.collapse_runs(documents)
    # Quotients of whole numbers of this size are equal as doubles only if they are equal.
    best = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("exponent"), -r.start, -r.period, r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.col2")).cast("bigint").alias("start"),
        F.col("best.length").cast("bigint").alias("length"),
        (-F.col("best.col3")).cast("bigint").alias("period"),
        F.expr("1000L * best.length DIV -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
