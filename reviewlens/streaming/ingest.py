"""Continuous ingest of files landing in a folder.

Staged JSON lines go through the file sink, whose commit log makes the output
exactly-once. Dump files need whole-file context (records span lines), which
the file source provides: a micro-batch always holds whole files. Each batch
is parsed with the batch parsers and written to its own ``batch_id=N``
folder with overwrite, so a replayed batch replaces its own output and the
table never holds a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.product_dump import ingest_product_lines
from reviewlens.operators.review_dump import ingest_review_lines
from reviewlens.sources.dump_text import number_lines


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_review_json_ingest(spark: SparkSession, source_dir: str, table_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Watch ``source_dir`` for JSON-lines files and append typed reviews to a
    Parquet table; progress lives in ``checkpoint_path``."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    typed = prepare_reviews(reader.load(source_dir))
    writer = (typed.writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def _dump_batches(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(source_dir)
    return raw.select("value", F.col("_metadata").alias("_metadata"),
                      F.col("_metadata.file_path").alias("dump_file"))


def _start_dump_ingest(spark, source_dir, table_path, checkpoint_path, parse, available_now,
                       interval, max_files) -> StreamingQuery:
    stream = _dump_batches(spark, source_dir, max_files)
    root = table_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = parse(number_lines(batch)).withColumn("dump_file", F.substring_index("dump_file", "/", -1))
        rows.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def start_review_dump_ingest(spark: SparkSession, source_dir: str, table_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Watch ``source_dir`` for review dump files; append typed reviews with their ``dump_file``."""
    return _start_dump_ingest(spark, source_dir, table_path, checkpoint_path,
                              lambda lines: ingest_review_lines(lines, keep_file=True),
                              available_now, interval, max_files)


def start_product_dump_ingest(spark: SparkSession, source_dir: str, table_path: str,
                              checkpoint_path: str, available_now: bool = True,
                              interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Watch ``source_dir`` for product dump files; append typed products with their ``dump_file``."""
    return _start_dump_ingest(spark, source_dir, table_path, checkpoint_path,
                              lambda lines: ingest_product_lines(lines, keep_file=True),
                              available_now, interval, max_files)


def read_batch_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows appended by a dump-ingest stream, without the batch folder column."""
    return spark.read.parquet(table_path).drop("batch_id")
