"""Joins with the catalog stay balanced when one product has most reviews."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import explore, features, profiles
from reviewlens.schemas import REVIEW_COLUMNS

SKEW = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW}
    for k, v in SKEW.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def tables(skewed):
    """Nine in ten reviews, all made up, are of product ``hot``, which is listed twice."""
    rows = skewed.range(0, 20_000, 1, 8)
    made = {"product_id": F.when(F.col("id") % 10 > 0, "hot").otherwise(F.concat(F.lit("p"), F.col("id") % 70)),
            "user_id": F.sha2(F.col("id").cast("string"), 256), "score": (F.col("id") % 5 + 1).cast("float"),
            "helpfulness_agreed": F.lit(1), "helpfulness_reviewed": F.lit(2),
            "reviewed_at": F.lit(datetime.datetime(2005, 1, 2))}
    reviews = rows.select(*[made.get(c, F.lit("x")).alias(c) for c in REVIEW_COLUMNS])
    products = skewed.createDataFrame([("hot", "Hot"), ("hot", "Hot"), ("p0", "Zero"), ("p10", None)],
                                      "product_id string, title string")
    return reviews, products


def executed(df) -> str:
    df.collect()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_counts_come_before_the_join(tables):
    got = [tuple(r) for r in explore.top_products(*tables).collect()]
    assert got[0] == (1, "hot", "Hot", 36_000) and got[1][1:3] == ("p0", "Zero") and len(got) == 2
    stats = {r["product_id"]: r for r in profiles.product_review_stats(*tables).collect()}
    assert stats["hot"]["review_count"] == stats["hot"]["agreed_sum"] == 36_000 and set(stats) == {"hot", "p0", "p10"}


def test_adaptive_execution_splits_both_product_joins(tables):
    plan = executed(features.als_dataset(*tables))
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_reviewers_of_one_product_are_dealt_out(tables):
    activity = profiles.reviewer_activity(*tables)
    assert re.search(r"SortMergeJoin\S* \[product_id#\d+, share#\d+\]", executed(activity))
    hot = activity.where("review_count = 2")
    assert hot.count() == 18_000 and hot.where("distinct_products = 1 and agreed_sum = 2").count() == 18_000
