"""Remove lines that many documents share.

How many documents hold a line is kept in sorted runs of line hashes, as a growing
collection needs it.  Each batch of documents leaves one run: its lines, without those
that the runs already know as common.  When a level has ``FAN_IN`` runs, they are merged
into one run of the next level, so a line's count is spread over few runs at any time.

A line is identified by 96 bits of hashes of its key: the line without white space at
both ends and with A-Z lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveylake.llm.winnowing import UPPER, once
from surveylake.llm.tables import stored
from surveylake.session import new_run_dir

FAN_IN = 4
BATCHES = 4
BROADCAST_LINES = 1_000_000
SPACE = " \t\n\x0b\f\r"
KEY = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(SPACE)), UPPER, UPPER.lower())


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Counts of documents per line, in levels of sorted runs under the session's shared folder."""

    def __init__(self, spark: SparkSession, common_from: int, fan_in: int = FAN_IN):
        self.spark, self.common_from, self.fan_in = spark, common_from, fan_in
        self.levels: list[list[str]] = [[]]

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType().add("hash_a", "long").add("hash_b", "integer").add("documents", "long")
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = new_run_dir(self.spark, f"line_runs_{level}")
        counts.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row with ``hash_a`` and ``hash_b`` per document and line."""
        counts = lines.groupBy(*KEY).agg(F.count("*").alias("documents"))
        runs = sum(self.levels, [])
        if runs:
            known = self._read(runs).where(F.col("documents") >= self.common_from)
            counts = counts.join(known, KEY, "left_anti")
        self._write(counts, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_in:
                merged, self.levels[level] = self.levels[level], []
                self._write(self._merged(merged), level + 1)

    def common(self) -> DataFrame:
        """Lines found in at least ``common_from`` documents."""
        return self._merged(sum(self.levels, [])).where(F.col("documents") >= self.common_from).select(*KEY)


def drop_common_lines(documents: DataFrame, common_from: int = 10, batches: int = BATCHES) -> DataFrame:
    """Texts without the lines that at least ``common_from`` documents hold.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``row`` (a struct of all input
    columns), ``n_lines``, ``n_dropped`` and ``kept``, the other lines joined by newlines.

    Lines of white space only always stay.  A null text is an empty one.  A line counts
    once per document, however often it stands there; rows that repeat both id and text
    count as one document, and each of them is returned.
    """
    spark = documents.sparkSession
    keys = F.transform(lines_of(F.col("text")), line_key)
    hashed = F.transform(keys, lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("hash_a"), F.hash(k).alias("hash_b"))))
    lines = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(hashed).alias("place", "line")).select(
            "doc_id", "text_hash", "place", "line.*"
        ),
        "document_lines",
    )

    runs = LineRuns(spark, common_from)
    document = ["doc_id", "text_hash"]
    for batch in range(batches):
        of_batch = lines.where((F.pmod(F.xxhash64(*document), F.lit(batches)) == batch) & F.col("hash_a").isNotNull())
        runs.add(of_batch.select(*document, *KEY).distinct())
    common = stored(runs.common(), "common_lines")
    if common.count() <= BROADCAST_LINES:
        common = F.broadcast(common)

    marks = (
        lines.join(common.withColumn("found", F.lit(True)), KEY, "left")
        .groupBy(*document)
        .agg(F.count("found").alias("found"), F.array_sort(F.collect_set(F.struct("place", F.col("found").isNotNull().alias("common")))).alias("marks"))
        .where("found > 0")
        .select(F.col("doc_id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), "marks")
    )

    def cut(text_lines: Column) -> Column:
        kept = F.filter(text_lines, lambda line, place: ~F.coalesce(F.get("marks", place)["common"], F.lit(False)))
        return F.struct(F.size(text_lines).alias("n_lines"), kept.alias("kept"))

    same = F.col("row.doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("row.text") == F.col("marked_hash"))
    return (
        documents.select(F.struct("*").alias("row"))
        .join(marks, same, "left")
        .select("row", once(lines_of(F.col("row.text")), cut).alias("cut"))
        .select("row", F.col("cut.n_lines").alias("n_lines"), (F.col("cut.n_lines") - F.size("cut.kept")).alias("n_dropped"), F.array_join("cut.kept", "\n").alias("kept"))
    )
