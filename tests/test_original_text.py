"""Dumps loaded with all their characters. The reviews and products are made up for the test."""

from __future__ import annotations

import pytest

from reviewlens.operators import original_text
from reviewlens.plans import ingest
from reviewlens.sources import tables
from tests.conftest import assert_same, data_dir, duck


def numbered(spark, text: str):
    rows = [("a.txt", i, line) for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "dump_file string, line_no long, line string").repartition(3)


def test_each_damaged_review_value_names_its_own_line(spark):
    lines = numbered(spark, "product/productId: B1\nreview/profileName: Zoë\nreview/summary: naïf\nreview/summary: plain\n"
                            "review/score: 5.0\n\n"
                            "review/text: 很好 ok\nreview/text:  très bien \nreview/other: é\n")
    typed = original_text.original_reviews(lines)
    assert {(r["profile_name"], r["summary"], r["text"], r["score"]) for r in typed.collect()} == {
        ("Zoë", "plain", None, 5.0), (None, None, " très bien ", None)}
    found = original_text.damaged_values(typed, "review", original_text.REVIEW_TEXT).collect()
    assert {tuple(r) for r in found} == {("review", "a.txt", 2, "profile_name", "Zoë", "Zo"),
                                         ("review", "a.txt", 8, "text", " très bien ", " trs bien")}


def test_each_damaged_product_value_names_its_own_line(spark):
    lines = numbered(spark, "title: été\nId: 1\nASIN: B1\n  title: Amélie\n  title:  Le Château  \n  group: DVD\n"
                            "Id: 2\nASIN: B2\n  title: 七人の侍\n  |Café[1]")
    typed = original_text.original_products(lines)
    found = original_text.damaged_values(typed, "product", original_text.PRODUCT_TEXT).collect()
    assert {tuple(r) for r in found} == {("product", "a.txt", 5, "title", "Le Château", "Le Chteau"),
                                         ("product", "a.txt", 9, "title", "七人の侍", "")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql_and_both_tables_are_saved(spark, folder):
    where = data_dir(folder)
    assert_same(ingest.ingest_original_text(spark, where), duck(where, original_text.DAMAGED_VALUES_SQL))
    assert tables.read_named(spark, "original_reviews").count() == ingest.review_dump.ingest_review_lines(
        tables.read_table(spark, where, "review_dump_lines")).count()
    assert "title" in tables.read_named(spark, "original_products").columns
