"""Features, indices and splits against their check SQL, plus split properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import features, profiles
from reviewlens.plans import recommend
from tests.conftest import assert_same, duck

CASES = [
    ("rating_interactions", features.RATING_INTERACTIONS_SQL),
    ("interaction_matrix_summary", profiles.INTERACTION_MATRIX_SUMMARY_SQL),
    ("id_indexing", features.ID_INDEXING_SQL),
    ("als_dataset", features.ALS_DATASET_SQL),
    ("fm_dataset", features.FM_DATASET_SQL),
    ("score_distribution_by_group", features.SCORE_DISTRIBUTION_BY_GROUP_SQL),
    ("hash_holdout_split", features.HASH_HOLDOUT_SPLIT_SQL),
    ("test_score_stddev", features.TEST_SCORE_STDDEV_SQL),
    ("split_preview", features.SPLIT_PREVIEW_SQL),
    ("fm_design_matrix", features.FM_DESIGN_MATRIX_SQL),
    ("standardized_labels", features.STANDARDIZED_LABELS_SQL),
    ("user_mean_baseline_rmse", features.USER_MEAN_BASELINE_RMSE_SQL),
    ("als_cold_start_rows", features.ALS_COLD_START_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, sql):
    assert_same(getattr(recommend, name)(spark, sf001), duck(sf001, sql))


def test_index_ties_break_by_value(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("b",), ("a",), ("d",)], "user_id STRING")
    idx = {r["value"]: r["index"] for r in features.index_ids(rows, ["user_id"]).collect()}
    assert idx == {"a": 0.0, "b": 1.0, "c": 2.0, "d": 3.0}


def test_exact_split_size_and_determinism(spark, sf001):
    rows = recommend.fm_dataset(spark, sf001)
    n = rows.count()
    a = features.exact_split(rows, 0.4, 42).persist()
    sides = {r["side"]: r["count"] for r in a.groupBy("side").count().collect()}
    assert sides["test"] == math.ceil(0.4 * n) and sides["train"] + sides["test"] == n
    b = features.exact_split(rows.repartition(7), 0.4, 42)
    key = [c for c in a.columns]
    assert a.exceptAll(b.select(*key)).count() == 0 and b.select(*key).exceptAll(a).count() == 0
    c = features.exact_split(rows, 0.4, 43)
    assert c.where("side = 'test'").exceptAll(a.where("side = 'test'")).count() > 0


def test_exact_split_keeps_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "x")] * 5 + [(2, "y")] * 5, "a INT, b STRING")
    out = features.exact_split(rows, 0.4, 1)
    assert out.count() == 10 and out.where("side = 'test'").count() == 4


def test_hash_split_is_disjoint_and_complete(spark, sf001):
    split = recommend.hash_holdout_split(spark, sf001)
    base = recommend.als_dataset(spark, sf001)
    assert split.count() == base.count()
    frac = split.where("side = 'train'").count() / split.count()
    assert 0.5 < frac < 0.7
    keys = ["user_id", "product_id", "reviewed_at"]
    both = split.groupBy(*keys).agg(F.countDistinct("side").alias("k")).where("k > 1")
    assert both.count() == 0


def test_keyed_random_split_is_disjoint_complete_and_keeps_keys_together(spark, sf001):
    rows = recommend.rating_interactions(spark, sf001)
    parts = features.random_split(rows, (0.6, 0.4), 3, keys=["user_id"])
    a, b = parts
    assert a.count() + b.count() == rows.count()
    assert a.select("user_id").intersect(b.select("user_id")).count() == 0
    assert 0.45 < a.count() / rows.count() < 0.75
    again = features.random_split(rows.repartition(7), (0.6, 0.4), 3, keys=["user_id"])[0]
    assert again.exceptAll(a).count() == 0 and a.exceptAll(again).count() == 0
