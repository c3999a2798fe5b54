"""Recommendations against brute force over every user and product."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from reviewlens.plans import recommend
from reviewlens.sources import tables


def test_every_user_gets_unseen_products(spark, sf0001):
    rows = recommend.recommend_unseen_products(spark, sf0001).toPandas()
    reviews = tables.reviews(spark, sf0001).select("user_id", "product_id").dropna().toPandas()
    assert set(rows["user_id"]) <= set(reviews["user_id"]) and np.isfinite(rows["prediction"]).all()
    assert not set(zip(rows["user_id"], rows["product_id"])) & set(zip(reviews["user_id"], reviews["product_id"]))
    for _, part in rows.sort_values("position").groupby("user_id"):
        assert list(part["position"]) == list(range(1, len(part) + 1))
        assert part["prediction"].is_monotonic_decreasing and part["product_id"].is_unique


def test_popular_quality_equals_brute_force(spark, sf0001):
    got = recommend.recommendation_ranking_quality(spark, sf0001).first()
    split = recommend.hash_holdout_split(spark, sf0001).select("user_id", "product_id", "side").toPandas()
    train, test = split[split.side == "train"], split[split.side == "test"]
    counts = train.groupby("product_id").size()
    ranked = sorted(counts.index, key=lambda p: (-counts[p], p))
    precision, recall = [], []
    for user, rows in train.groupby("user_id"):
        own = set(rows.product_id)
        relevant = set(test[test.user_id == user].product_id) & set(ranked) - own
        if relevant:
            hits = len(relevant & set([p for p in ranked if p not in own][:10]))
            precision.append(hits / 10)
            recall.append(hits / len(relevant))
    assert got["n_users"] == len(precision) > 0
    assert np.isclose(got["popular_precision"], np.mean(precision)) and np.isclose(got["popular_recall"], np.mean(recall))
    assert 0 <= got["als_precision"] <= 1 and 0 <= got["als_recall"] <= 1
