"""Streaming jobs: files arrive in batches with the query stopped in between,
and the result must equal the batch job over all files."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from reviewlens.operators import explore, prepare, review_dump
from reviewlens.sources import tables
from reviewlens.streaming import counts, ingest
from tests.conftest import assert_same


def _arrive(src_files, target):
    os.makedirs(target, exist_ok=True)
    for f in src_files:
        shutil.copy(f, os.path.join(target, os.path.basename(f)))


def _parts(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder)
                  if not f.startswith(("_", ".")) and not f.endswith(".crc"))


def test_json_ingest_resumes_without_loss_or_repeats(spark, tmp_path, sf001):
    values = tables.read_table(spark, sf001, "review_json_lines")
    values.repartition(4).write.text(str(tmp_path / "staged"))
    files = _parts(str(tmp_path / "staged"))
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for batch in (files[:1], files[1:3], files[3:]):
        _arrive(batch, land)
        ingest.start_review_json_ingest(spark, land, out, ckpt).awaitTermination()
    assert_same(spark.read.parquet(out), prepare.prepare_reviews(values).toPandas())


def test_dump_ingest_keeps_files_whole(spark, tmp_path, sf001):
    lines = tables.read_table(spark, sf001, "review_dump_lines")
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(land)
    pdf = lines.toPandas().sort_values(["dump_file", "line_no"])
    for name, part in pdf.groupby("dump_file"):
        with open(os.path.join(str(tmp_path), name.replace(".gz", "")), "w", newline="") as fh:
            fh.write("".join(x + "\n" for x in part["line"]))
    names = sorted(n.replace(".gz", "") for n in pdf["dump_file"].unique())
    for name in names:
        os.replace(os.path.join(str(tmp_path), name), os.path.join(land, name))
        ingest.start_review_dump_ingest(spark, land, out, ckpt).awaitTermination()
    got = ingest.read_batch_table(spark, out).withColumn("dump_file", F.concat("dump_file", F.lit(".gz")))
    assert_same(got, review_dump.ingest_review_lines(lines, keep_file=True).toPandas())


def test_running_counts_match_batch_counts(spark, tmp_path, sf001):
    reviews = tables.reviews(spark, sf001)
    reviews.repartition(5).write.parquet(str(tmp_path / "staged"))
    files = _parts(str(tmp_path / "staged"))
    land = str(tmp_path / "land")
    products = tables.products(spark, sf001)
    for i, batch in enumerate((files[:2], files[2:])):
        _arrive(batch, land)
        counts.start_score_year_counts(spark, land, products, str(tmp_path / "sy"), str(tmp_path / "c1"),
                                       max_files=1).awaitTermination()
        counts.start_product_review_counts(spark, land, str(tmp_path / "pc"), str(tmp_path / "c2"),
                                           max_files=1).awaitTermination()
    got = counts.latest_rows(spark, str(tmp_path / "sy"), ["score", "year"]).select("score", "year", "count")
    batch = explore.score_year_counts(explore.reviews_with_titles(reviews, products)).drop("bubble_size")
    assert_same(got, batch.toPandas())
    per_product = counts.latest_rows(spark, str(tmp_path / "pc"), ["product_id"])
    expected = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"),
                                                 F.max("reviewed_at").alias("last_reviewed_at"))
    assert_same(per_product.select("product_id", "review_count", "last_reviewed_at"), expected.toPandas())


def test_compacted_log_equals_latest_rows(spark, tmp_path, sf001):
    reviews = tables.reviews(spark, sf001)
    reviews.repartition(3).write.parquet(str(tmp_path / "land"))
    q = counts.start_product_review_counts(spark, str(tmp_path / "land"), str(tmp_path / "pc"),
                                           str(tmp_path / "ck"), max_files=1)
    q.awaitTermination()
    latest = counts.latest_rows(spark, str(tmp_path / "pc"), ["product_id"])
    compacted = counts.compact_update_log(spark, str(tmp_path / "pc"), ["product_id"], str(tmp_path / "compact"))
    assert_same(compacted, latest.toPandas())
