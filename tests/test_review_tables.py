"""Histories, category trees, keywords and merged deliveries. All rows here are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.operators import catalog, deliveries, history, keywords
from reviewlens.plans import exploration, ingest
from reviewlens.schemas import REVIEWS
from reviewlens.sources import tables
from tests.conftest import assert_same, canonical, data_dir, duck

DAY = dt.datetime(2001, 5, 6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    where = data_dir(folder)
    assert_same(exploration.rating_history_features(spark, where), duck(where, history.RATING_HISTORY_SQL))
    assert_same(exploration.category_tree_reviews(spark, where), duck(where, catalog.CATEGORY_TREE_REVIEWS_SQL))
    assert_same(exploration.product_review_keywords(spark, where), duck(where, keywords.PRODUCT_KEYWORDS_SQL))


def test_history_counts_strictly_earlier_ratings(spark):
    hours = [0, 1, 1, 30, 30, 80]
    rows = [("p", None, None, None, "u", float(i), 0, 0, DAY + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    got = history.rating_history(spark.createDataFrame(rows, REVIEWS).repartition(3)).collect()
    for r in got:
        before = [i for i, h in enumerate(hours) if DAY + dt.timedelta(hours=h) < r["reviewed_at"]]
        mean = sum(before) / len(before) if before else None
        assert (r["user_reviews"], r["user_mean_score"], r["product_reviews"], r["product_mean_score"]) == (len(before), mean) * 2
    assert len(got) == len(hours)


def test_path_ancestors(spark):
    paths = spark.createDataFrame([("|DVD[1]|Drama[5]",), ("a||b|",), ("",), ("|",)], "path string")
    got = [r[0] for r in paths.select(catalog.path_ancestors(paths["path"])).collect()]
    assert got == [["|DVD[1]", "|DVD[1]|Drama[5]"], ["a", "a|", "a||b", "a||b|"], [], ["|"]]


def test_delivery_replaces_known_reviews_and_adds_new_ones(spark):
    nan = float("nan")
    row = lambda text, score, agreed, reviewed: ("p", None, None, text, "u", score, agreed, reviewed, DAY)
    stored = spark.createDataFrame([row("a", 5.0, 1, 2), row("a", 5.0, 1, 3), row("b", nan, 0, 0), row("c", 1.0, 7, 8), row("c", 1.0, 7, 8)], REVIEWS)
    delivery = spark.createDataFrame([row("a", 5.0, 3, 9), row("a", 5.0, 4, 9), row("a", 5.0, None, None), row("b", nan, None, 1),
                                      row("A", 5.0, None, None)], REVIEWS)
    merged, report = deliveries.merge_delivery(stored, delivery)
    assert {(r["text"], r["helpfulness_agreed"], r["helpfulness_reviewed"], r["replaced"]) for r in report.collect()} == {
        ("a", 4, 9, 2), ("b", None, 1, 1), ("A", None, None, 0)}
    assert merged.count() == 5 and merged.where("text = 'c'").count() == 2
    again, second = deliveries.merge_delivery(merged, delivery)
    assert canonical(again.toPandas()) == canonical(merged.toPandas())
    assert {r["replaced"] for r in second.collect()} == {1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_table_holds_every_review(spark, folder):
    where = data_dir(folder)
    report = ingest.merge_review_delivery(spark, where)
    added, replaced = report.selectExpr("count(*)", "sum(replaced)").first()
    assert tables.read_named(spark, "merged_reviews").count() == tables.reviews(spark, where).count() - replaced + added
