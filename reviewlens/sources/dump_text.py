"""Dump text files as a line table, and JSON-lines files.

Spark's text source splits files into byte ranges and reads each line in
exactly one range. Within a task, rows of one range come in file order, and
``monotonically_increasing_id`` counts rows consecutively within a task. So a
line's number is the number of lines in earlier ranges of its file plus its
position in its range: a small per-range aggregate and a running sum over
ranges, with no shuffle of the lines themselves. Any split size gives the
same numbering. Gzip files are read whole by one task each (the codec cannot
be split), so prefer many files.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(raw: DataFrame) -> DataFrame:
    """Text-source rows to ``(dump_file, line_no, line)``.

    ``raw`` must come straight from a text scan, with ``value`` and
    ``dump_file`` columns; the file metadata and row ids are taken here,
    before anything can reorder the rows.
    """
    rows = raw.select(
        "dump_file",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_range"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    ranges = rows.groupBy("dump_file", "_path", "_range").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("dump_file").orderBy("_path", "_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = ranges.select("dump_file", "_path", "_range", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(ranges, ["dump_file", "_path", "_range"])
            .select("dump_file",
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def with_dump_file(raw: DataFrame) -> DataFrame:
    """Name each text row's dump file: a ``dump_file=...`` partition folder, else the
    path below the folder that all files share, so equal names in several folders
    stay apart."""
    if "dump_file" in raw.columns:
        return raw
    plain = lambda uri: re.sub("^file:/*", "/", uri)  # local paths come with one or three slashes
    folders = [plain(f).rpartition("/")[0] + "/" for f in raw.inputFiles()]
    shared = os.path.commonprefix(folders).rpartition("/")[0] + "/"
    path = F.regexp_replace("_metadata.file_path", "^file:/*", "/")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    start = len(unquote(shared)) + 1
    return raw.withColumn("dump_file", F.substring(path, start, 1 << 30))


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read dump text files into ``(dump_file, line_no, line)``.

    Lines are split at ``\\n`` only, so CRLF lines keep their ``\\r``.
    ``dump_file`` is the file's name, with its folder where there are several,
    or the value of a ``dump_file=...`` partition folder when the files are
    laid out that way.
    """
    return number_lines(with_dump_file(spark.read.option("lineSep", "\n").text(path)))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files as one ``value`` string per line, parsed later with a fixed schema."""
    return spark.read.text(path)


def write_json_lines(json_text: DataFrame, path: str) -> None:
    """Write a column of JSON object text as JSON-lines files, overwriting."""
    json_text.write.mode("overwrite").text(path)
