"""Dump framing and parsing: check SQL, edge cases from rows built here,
and exact round trips through text files of any split size."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import framing, prepare, product_dump, review_dump
from reviewlens.plans import ingest
from reviewlens.sources import dump_text, tables
from tests.conftest import assert_same, data_dir, duck

SQL_CASES = [
    ("frame_review_records", framing.FRAME_REVIEW_RECORDS_SQL),
    ("frame_product_records", framing.FRAME_PRODUCT_RECORDS_SQL),
    ("ingest_review_type_failures", review_dump.REVIEW_TYPE_FAILURES_SQL),
    ("product_attributes", product_dump.PRODUCT_ATTRIBUTES_SQL),
    ("product_similar_items", product_dump.PRODUCT_SIMILAR_ITEMS_SQL),
    ("product_category_paths", product_dump.PRODUCT_CATEGORY_PATHS_SQL),
    ("product_embedded_reviews", product_dump.PRODUCT_EMBEDDED_REVIEWS_SQL),
    ("product_dump_validation", product_dump.PRODUCT_DUMP_VALIDATION_SQL),
    ("stage_review_dump_json", review_dump.STAGE_REVIEW_DUMP_JSON_SQL),
    ("stage_product_dump_json", product_dump.STAGE_PRODUCT_DUMP_JSON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_check_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same(getattr(ingest, name)(spark, d), duck(d, sql))


def _lines(spark, text: str, name: str = "f.txt"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "dump_file STRING, line_no BIGINT, line STRING")


# Made-up review records for the edge cases below.
REVIEWS_TEXT = "\n".join([
    "product/productId: P1",
    "review/userId: U1",
    "review/helpfulness: x/4",
    "review/score: 4.0",
    "review/score: 5.0",
    "review/time: 1182729600",
    "review/summary:abc",
    "review/text: café ok",
    "wrapped tail without colon",
    "review/text: second half",
    "",
    "",
    "  product/productId: P2\r",
    "review/helpfulness: 1/2/3",
    "review/time: 99999999999999",
    "review/summary:",
])


def test_review_dump_edge_cases(spark):
    rows = review_dump.ingest_review_lines(_lines(spark, REVIEWS_TEXT)).collect()
    assert len(rows) == 3  # the colon-less tail splits the first review in two
    first = [r for r in rows if r["product_id"] == "P1"][0]
    assert first["score"] == 5.0 and first["helpfulness_agreed"] is None
    assert first["helpfulness_reviewed"] == 4 and first["summary"] == "bc"
    assert first["text"] == "caf ok" and str(first["reviewed_at"]) == "2007-06-25 00:00:00"
    half = [r for r in rows if r["product_id"] is None][0]
    assert half["text"] == "second half"
    last = [r for r in rows if r["product_id"] == "P2"][0]
    assert (last["helpfulness_agreed"], last["helpfulness_reviewed"]) == (1, 2)
    assert last["reviewed_at"] is None and last["summary"] == ""


def test_review_type_failures_count_bad_values(spark):
    report = {r["field"]: (r["present"], r["failed"])
              for r in review_dump.review_type_failures(_lines(spark, REVIEWS_TEXT)).collect()}
    assert report == {"review/score": (1, 0), "review/helpfulness": (2, 1), "review/time": (2, 1)}


# A made-up product dump in the dump's layout.
PRODUCTS_TEXT = "\n".join([
    "# comment",
    "Total items: 2",
    "",
    "Id:   0",
    "ASIN: P0",
    "  discontinued product",
    "",
    "Id:   1",
    "ASIN: P42",
    "  title: Harbor Lights: Part Two",
    "  group: DVD",
    "  salesrank: 1200",
    "  similar: 5  A  B",
    "  categories: 2",
    "   |DVD[1]|Genres[2]|Dra",
    "ma[3]",
    "   |Video[9]",
    "  reviews: total: 2  downloaded: 2  avg rating: 4",
    "    2001-3-9  cutomer: U7  rating: 5  votes:   4  helpful:   3",
    "    2002-11-20  cutomer:  U8  rating: x  votes:   0  helpful:   0",
])


def test_product_dump_rules(spark):
    rows = {r["product_id"]: r for r in product_dump.ingest_product_lines(_lines(spark, PRODUCTS_TEXT)).collect()}
    assert set(rows) == {"P0", "P42"}
    assert rows["P0"]["categories"] is None and rows["P0"]["similar_items"] is None
    p = rows["P42"]
    assert p["title"] == "Harbor Lights: Part Two" and p["sales_rank"] == 1200
    assert p["similar_items"] == ["A", "B"]
    assert p["categories"] == ["|DVD[1]|Genres[2]|Dra", "|Video[9]"]
    assert [tuple(r) for r in p["reviews"]] == [("U7", 5, 4, 3), ("U8", None, 0, 0)]
    checks = {r["check_name"]: r["count"] for r in
              product_dump.product_dump_validation(_lines(spark, PRODUCTS_TEXT)).collect()}
    assert checks == {"similar_count_mismatch": 1, "embedded_review_bad_number": 1,
                      "ignored_line": 2, "missing_asin": 0}


def _render(lines_df, folder, crlf=False, compress=False):
    """Write a line table as one text file per dump file, in line order."""
    os.makedirs(folder, exist_ok=True)
    pdf = lines_df.toPandas().sort_values(["dump_file", "line_no"])
    for name, part in pdf.groupby("dump_file"):
        body = "".join(line.rstrip("\r") + ("\r\n" if crlf else "\n") for line in part["line"])
        path = os.path.join(folder, name if compress else name.replace(".gz", ""))
        opener = gzip.open if compress else open
        with opener(path, "wt", encoding="utf-8", newline="") as fh:
            fh.write(body)


@pytest.mark.parametrize("split_bytes", [256, 1 << 27])
def test_text_files_give_the_same_lines_for_any_split(spark, tmp_path, sf0001, split_bytes):
    lines = tables.read_table(spark, sf0001, "review_dump_lines").withColumn(
        "line", F.regexp_replace("line", "\r$", ""))
    _render(lines, str(tmp_path / "plain"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        back = dump_text.read_dump_lines(spark, str(tmp_path / "plain"))
        back = back.withColumn("dump_file", F.concat("dump_file", F.lit(".gz")))
        assert_same(back, lines.toPandas())
        framed = framing.frame_records(back, "product/productId")
        expected = framing.frame_records(lines, "product/productId")
        assert_same(framed, expected.toPandas())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_crlf_gzip_files_parse_like_lf(spark, tmp_path, sf0001):
    lines = tables.read_table(spark, sf0001, "review_dump_lines")
    _render(lines, str(tmp_path / "crlf"), crlf=True, compress=True)
    got = ingest.ingest_review_dump_files(spark, str(tmp_path / "crlf"), str(tmp_path / "table"))
    assert_same(got, duck(sf0001, review_dump.INGEST_REVIEW_DUMP_SQL))


def test_staged_json_round_trips(spark, tmp_path, sf001):
    lines = tables.read_table(spark, sf001, "review_dump_lines")
    back = ingest.stage_review_dump(lines, str(tmp_path / "reviews"))
    assert_same(back, review_dump.review_field_maps(lines).toPandas())
    plines = tables.read_table(spark, sf001, "product_dump_lines")
    pback = ingest.stage_product_dump(plines, str(tmp_path / "products"))
    assert_same(pback, product_dump.product_staging_records(plines).toPandas())


def test_prepare_tables(spark, tmp_path, sf001):
    values = tables.read_table(spark, sf001, "review_json_lines")
    got = ingest.prepare_reviews_table(values, str(tmp_path / "reviews"))
    assert_same(got, duck(sf001, prepare.PREPARE_REVIEWS_TABLE_SQL))
    products = ingest.prepare_products_table(tables.read_table(spark, sf001, "product_json_lines"),
                                             str(tmp_path / "products"))
    assert_same(products, duck(sf001, prepare.PREPARE_PRODUCTS_TABLE_SQL))
    made_up = spark.createDataFrame([
        ('{"id": "1", "ASIN": "P1", "categories": "0", "salesrank": "12", "similar_items": []}',),
        ('{"ASIN": "P2", "categories": ["|A[1]"], "reviews": [{"customer_id": "C", "rating": 5.0, '
         '"votes": "x", "helpful": 1}]}',),
        ('{}',), ('not json',),
    ], "value STRING")
    rows = {r["product_id"]: r for r in prepare.prepare_products(made_up).collect()}
    assert set(rows) == {"P1", "P2"}
    assert rows["P1"]["categories"] is None and rows["P1"]["sales_rank"] == 12
    assert rows["P1"]["similar_items"] == []
    assert [tuple(r) for r in rows["P2"]["reviews"]] == [("C", 5, None, 1)]


def test_staged_products_type_back_to_the_parsed_table(spark, sf001):
    lines = tables.read_table(spark, sf001, "product_dump_lines")
    staged = product_dump.staged_product_json(product_dump.product_staging_records(lines))
    assert_same(prepare.prepare_products(staged), product_dump.ingest_product_lines(lines).toPandas())


def test_rendered_reviews_parse_back_to_their_rows(spark, tmp_path, sf001):
    # Rows whose text survives the dump format unchanged: ASCII only and
    # without surrounding white space (the parser strips lines).
    reviews = tables.reviews(spark, sf001)
    text_cols = ["product_id", "profile_name", "summary", "text", "user_id"]
    clean = reviews.dropna()
    for c in text_cols:
        clean = clean.where((F.col(c) == F.regexp_replace(F.trim(F.col(c)), r"[^\x00-\x7F]", ""))
                            & ~F.col(c).contains("\n") & ~F.col(c).contains("\r"))
    clean = clean.where(~F.isnan("score"))
    record = F.concat_ws("\n",
                         F.concat(F.lit("product/productId: "), "product_id"),
                         F.concat(F.lit("review/userId: "), "user_id"),
                         F.concat(F.lit("review/profileName: "), "profile_name"),
                         F.concat(F.lit("review/helpfulness: "), F.col("helpfulness_agreed").cast("string"),
                                  F.lit("/"), F.col("helpfulness_reviewed").cast("string")),
                         F.concat(F.lit("review/score: "), F.format_number("score", 1)),
                         F.concat(F.lit("review/time: "), F.unix_timestamp("reviewed_at").cast("string")),
                         F.concat(F.lit("review/summary: "), "summary"),
                         F.concat(F.lit("review/text: "), "text"),
                         F.lit(""))
    clean.select(record.alias("value")).repartition(3).write.text(str(tmp_path / "dump"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = ingest.ingest_review_dump_files(spark, str(tmp_path / "dump"), str(tmp_path / "table"))
        assert back.count() == clean.count()
        assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_command_line_ingest_writes_the_tables_folder(spark, tmp_path, sf0001):
    from reviewlens.__main__ import ingest_dumps

    for name in ("review_dump_lines", "product_dump_lines"):
        _render(tables.read_table(spark, sf0001, name), str(tmp_path / name), compress=True)
    out = str(tmp_path / "tables")
    ingest_dumps(spark, str(tmp_path / "review_dump_lines"), str(tmp_path / "product_dump_lines"), out)
    assert_same(tables.reviews(spark, out), duck(sf0001, review_dump.INGEST_REVIEW_DUMP_SQL))
    assert_same(tables.products(spark, out), duck(sf0001, product_dump.INGEST_PRODUCT_DUMP_SQL))


@pytest.mark.parametrize("block_lines,super_blocks", [(3, 2), (7, 3), (50, 1)])
def test_framing_is_the_same_for_tiny_blocks(spark, sf0001, block_lines, super_blocks):
    # Tiny blocks make most records span blocks and super-blocks, exercising the carries.
    for name, key in (("review_dump_lines", "product/productId"), ("product_dump_lines", "Id")):
        lines = tables.read_table(spark, sf0001, name)
        small = framing.frame_records(lines, key, block_lines, super_blocks)
        assert_same(small, framing.frame_records(lines, key).toPandas())
    lines = tables.read_table(spark, sf0001, "review_dump_lines")
    start = F.when(F.col("line").contains(":") == F.lit(False), F.col("line_no"))
    a = framing.assign_records(lines, start, F.lit(0).cast("bigint"), block_lines, super_blocks)
    b = framing.assign_records(lines, start, F.lit(0).cast("bigint"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
