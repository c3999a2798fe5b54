"""Corner cases with rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.scalar import parse_float, utc_text
from reviewlens.operators.prepare import integral_long
from reviewlens.operators.product_dump import product_attributes
from reviewlens.plans import ingest
from reviewlens.sources import tables


def test_scores_must_be_decimal_numbers(spark):
    df = spark.createDataFrame([(s,) for s in ("5.0", " 4", "5d", "4.0f", "0x1p3", "NaN", "1e0", None)], "s string")
    assert [r[0] for r in df.select(parse_float(F.col("s"))).collect()] == [5.0, 4.0, None, None, None, None, 1.0, None]


def test_large_integral_numbers_are_kept(spark):
    df = spark.createDataFrame([(s,) for s in ("5", "5.0", "1e16", "5.5", "1e30", "x", None)], "s string")
    assert [r[0] for r in df.select(integral_long(F.col("s"))).collect()] == [5, 5, 10 ** 16, None, None, None, None]


def test_repeated_id_line_gives_one_attribute(spark):
    lines = ["Id:   7", "ASIN: P000000001", "  id: 9", "  title: Made up for the test"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "dump_file string, line_no long, line string")
    rows = [(r["attribute"], r["value"]) for r in product_attributes(df).collect()]
    assert sorted(a for a, _ in rows) == ["ASIN", "id", "title"]
    assert dict(rows)["id"] == "9"


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_utc_text_ignores_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    seconds = int(dt.datetime(2005, 10, 16, tzinfo=dt.timezone.utc).timestamp())
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(seconds)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2005-10-16 00:00:00"


def test_files_of_one_name_in_two_folders_keep_their_reviews(spark, tmp_path):
    for folder, score in (("a", "1.0"), ("b", "2.0")):
        (tmp_path / "dump" / folder).mkdir(parents=True)
        (tmp_path / "dump" / folder / "movies.txt").write_text(
            f"product/productId: P000000001\nreview/userId: U{folder}\nreview/score: {score}\n")
    got = ingest.ingest_review_dump_files(spark, str(tmp_path / "dump" / "*"), str(tmp_path / "table"))
    assert sorted((r["user_id"], r["score"]) for r in got.collect()) == [("Ua", 1.0), ("Ub", 2.0)]


def test_named_table_is_overwritten_and_read_by_name(spark, tmp_path):
    for n in (1, 3):
        tables.save_table(spark.range(n), str(tmp_path / "numbers"), "saved_numbers")
    assert tables.catalog_table(spark, "saved_numbers").count() == 3
    spark.sql("DROP TABLE saved_numbers")
