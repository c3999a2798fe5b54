"""Running counts over arriving reviews.

Aggregation state lives in the checkpoint, so a restart resumes without lost
or double counts, and no watermark is set: late reviews are counted like any
other (the state holds one row per key). Each micro-batch's changed keys are
written to their own ``batch_id=N`` folder (update mode, replay-safe), and the
current table is the latest row per key, so nothing rewrites the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.scalar import review_year
from reviewlens.operators.explore import complete_rows
from reviewlens.schemas import REVIEWS


def _review_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(REVIEWS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start_update_log(counts: DataFrame, output_path: str, checkpoint_path: str,
                      available_now: bool, interval: str) -> StreamingQuery:
    root = output_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_rows(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch."""
    log = spark.read.parquet(output_path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in values])


def compact_update_log(spark: SparkSession, output_path: str, keys: list[str],
                       compacted_path: str) -> DataFrame:
    """Write the current table (latest row per key) as a plain Parquet table.

    Readers of a long-running stream can use the compacted copy instead of
    scanning every batch folder; the stream itself keeps appending batches.
    """
    latest_rows(spark, output_path, keys).write.mode("overwrite").parquet(compacted_path)
    return spark.read.parquet(compacted_path)


def start_score_year_counts(spark: SparkSession, source_dir: str, products: DataFrame,
                            output_path: str, checkpoint_path: str, available_now: bool = True,
                            interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Counts of complete titled reviews per (score, year) as reviews arrive.

    ``products`` is the static catalog; the stream-static inner join attaches
    titles exactly as the batch summary does.
    """
    reviews = _review_stream(spark, source_dir, max_files)
    titled = reviews.join(products.select("product_id", "title"), "product_id")
    counts = (complete_rows(titled).groupBy("score", review_year(F.col("reviewed_at")).alias("year"))
              .agg(F.count(F.lit(1)).alias("count")))
    return _start_update_log(counts, output_path, checkpoint_path, available_now, interval)


def start_product_review_counts(spark: SparkSession, source_dir: str, output_path: str,
                                checkpoint_path: str, available_now: bool = True,
                                interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Per-product review counts and latest review time as reviews arrive."""
    reviews = _review_stream(spark, source_dir, max_files)
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"),
                                               F.max("reviewed_at").alias("last_reviewed_at"))
    return _start_update_log(counts, output_path, checkpoint_path, available_now, interval)


STREAM_SCORE_YEAR_COUNTS_SQL = """
SELECT r.score, CAST(year(r.reviewed_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS count
FROM movie_reviews r JOIN product_catalog p ON r.product_id = p.product_id
WHERE r.product_id IS NOT NULL AND r.profile_name IS NOT NULL AND r.summary IS NOT NULL
  AND r.text IS NOT NULL AND r.user_id IS NOT NULL AND r.score IS NOT NULL AND NOT isnan(r.score)
  AND r.helpfulness_agreed IS NOT NULL AND r.helpfulness_reviewed IS NOT NULL
  AND r.reviewed_at IS NOT NULL AND p.title IS NOT NULL
GROUP BY 1, 2
"""

STREAM_PRODUCT_REVIEW_COUNTS_SQL = """
SELECT product_id, count(*) AS review_count, max(reviewed_at) AT TIME ZONE 'UTC' AS last_reviewed_at
FROM movie_reviews GROUP BY product_id
"""
