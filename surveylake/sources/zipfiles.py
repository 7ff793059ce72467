"""Reading one named CSV member out of each of many zip archives.

Archives are spread one per task.  Each task opens its archive by path and
streams the member in chunks, so memory per task is bounded by one chunk,
whatever the size of the archive.  Where only Spark can open the storage, it
hands over whole archives instead, of up to
``spark.sql.sources.binaryFile.maxLength`` (2 GB by default).  Archives are
never modified or removed.
"""

from __future__ import annotations

import io
import zipfile
from typing import Iterator, Optional

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from surveylake.sources.files import file_system, opens_in_python

CHUNK_ROWS = 100_000


class MissingMemberError(LookupError):
    """An archive lacks the requested member."""


def _archives(batch: pd.DataFrame) -> Iterator[tuple[str, zipfile.ZipFile]]:
    """Every archive of a batch of paths, opened in place, or from its ``content`` where that came along."""
    for row in batch.itertuples(index=False):
        if "content" in batch.columns:
            source = io.BytesIO(row.content)
        else:
            files, inner = file_system(row.path)
            source = files.open_input_file(inner)
        with source, zipfile.ZipFile(source) as archive:
            yield row.path, archive


def _member_header(member: str):
    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, archive in _archives(pdf):
                if member not in archive.namelist():
                    out.append((path, None))
                    continue
                with archive.open(member) as f:
                    first = io.TextIOWrapper(f, encoding="utf-8").readline()
                out.append((path, first.rstrip("\r\n")))
            yield pd.DataFrame(out, columns=["path", "header"])

    return headers


def _member_rows(member: str, columns: list[str]):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, archive in _archives(pdf):
                if member not in archive.namelist():
                    continue
                with archive.open(member) as f:
                    for chunk in pd.read_csv(f, dtype=str, keep_default_na=False, na_values=[""], chunksize=CHUNK_ROWS):
                        chunk = chunk.reindex(columns=columns)
                        chunk = chunk.astype(object).where(chunk.notna(), None)
                        chunk["archive"] = path
                        yield chunk

    return rows


def zip_csv_scan(spark: SparkSession, paths, member: str, on_missing: str = "error",
                 columns: Optional[list[str]] = None) -> DataFrame:
    """All rows of ``member`` from every archive, every column a string, plus the archive path.

    Columns are aligned by header name across archives (absent ones are
    NULL).  An archive without the member raises ``MissingMemberError``, or
    is skipped with ``on_missing='skip'``.
    """
    files = spark.read.format("binaryFile").load(paths)
    listed = [row["path"] for row in files.select("path").collect()]  # a file listing, not data
    in_place = all(opens_in_python(path) for path in listed[:1])
    spread = files.select("path", *([] if in_place else ["content"])).repartition(max(1, len(listed)))
    if columns is None:
        headers = spread.mapInPandas(_member_header(member), "path string, header string").collect()
        missing = [h["path"] for h in headers if h["header"] is None]
        if missing and on_missing == "error":
            raise MissingMemberError(f"{len(missing)} archives lack {member!r}, e.g. {missing[0]}")
        columns = []
        for h in headers:
            for c in (h["header"] or "").split(","):
                c = c.strip().strip('"')
                if c and c not in columns:
                    columns.append(c)
    schema = ", ".join(f"`{c}` string" for c in columns) + ", archive string"
    return spread.mapInPandas(_member_rows(member, list(columns)), schema)
