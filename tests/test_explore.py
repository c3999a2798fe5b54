"""Exploration summaries against their check SQL, plus null-rule and
tie-breaking cases on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import catalog, density, explore, profiles
from reviewlens.plans import exploration
from reviewlens.schemas import PRODUCTS, REVIEWS
from tests.conftest import assert_same, duck

CASES = [
    ("reviews_with_titles", explore.REVIEWS_WITH_TITLES_SQL),
    ("score_distribution", explore.SCORE_DISTRIBUTION_SQL),
    ("score_helpfulness_counts", explore.SCORE_HELPFULNESS_COUNTS_SQL),
    ("helpfulness_frequency", explore.HELPFULNESS_FREQUENCY_SQL),
    ("score_frequency", explore.SCORE_FREQUENCY_SQL),
    ("score_helpfulness_correlation", explore.SCORE_HELPFULNESS_CORRELATION_SQL),
    ("score_year_counts", explore.SCORE_YEAR_COUNTS_SQL),
    ("score_year_pivot", explore.SCORE_YEAR_PIVOT_SQL),
    ("top_reviewers", explore.TOP_REVIEWERS_SQL),
    ("top_products", explore.TOP_PRODUCTS_SQL),
    ("reviews_preview", explore.REVIEWS_PREVIEW_SQL),
    ("score_helpfulness_joint_density", density.JOINT_DENSITY_SQL),
    ("score_helpfulness_marginal_density", density.MARGINAL_DENSITY_SQL),
    ("product_review_stats", profiles.PRODUCT_REVIEW_STATS_SQL),
    ("reviewer_activity", profiles.REVIEWER_ACTIVITY_SQL),
    ("yearly_review_activity", profiles.YEARLY_REVIEW_ACTIVITY_SQL),
    ("unknown_product_reviews", profiles.UNKNOWN_PRODUCT_REVIEWS_SQL),
    ("repeated_review_rows", profiles.REPEATED_REVIEW_ROWS_SQL),
    ("duplicate_title_products", catalog.DUPLICATE_TITLE_PRODUCTS_SQL),
    ("catalog_group_summary", catalog.CATALOG_GROUP_SUMMARY_SQL),
    ("embedded_review_rating_counts", catalog.EMBEDDED_REVIEW_RATING_COUNTS_SQL),
    ("similar_items_in_catalog", catalog.SIMILAR_ITEMS_IN_CATALOG_SQL),
    ("category_top_level_counts", catalog.CATEGORY_TOP_LEVEL_COUNTS_SQL),
    ("category_depth_counts", catalog.CATEGORY_DEPTH_COUNTS_SQL),
    ("helpfulness_ratio_by_score", explore.HELPFULNESS_RATIO_BY_SCORE_SQL),
    ("reviewer_catalog_overlap", catalog.REVIEWER_CATALOG_OVERLAP_SQL),
    ("review_length_by_score", explore.REVIEW_LENGTH_BY_SCORE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, sql):
    assert_same(getattr(exploration, name)(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_matches_check_sql_on_odd_rows(spark, name, sql):
    from tests.conftest import data_dir
    odd = data_dir("odd")
    assert_same(getattr(exploration, name)(spark, odd), duck(odd, sql))


def _small(spark):
    t = dt.datetime(2005, 3, 1)
    reviews = spark.createDataFrame([
        ("P1", "A", "s", "t", "U1", 5.0, 1, 2, t),
        ("P1", None, "s", "t", "U1", 5.0, 1, 2, t),      # null profile: out of complete rows only
        ("P1", "A", "s", "t", "U2", float("nan"), 1, 2, t),
        ("P2", "A", "s", "t", None, 3.0, None, 2, t),
        ("P2", "A", "s", "t", "U3", 3.0, 0, 0, dt.datetime(2006, 1, 1)),
        ("P9", "A", "s", "t", "U3", 1.0, 0, 0, t),          # unknown product
    ], REVIEWS)
    products = spark.createDataFrame([
        ("P1", None, "DVD", None, 5, [], "Title 1"),
        ("P2", None, "DVD", None, 7, [], "Title 2"),
        ("P2", None, "DVD", None, 9, [], "Title 2"),          # listed twice: doubles P2's reviews
    ], PRODUCTS)
    return explore.reviews_with_titles(reviews, products)


def test_null_rules_differ_between_summaries(spark):
    titled = _small(spark)
    assert titled.count() == 7
    dist = {r["score"]: r["count"] for r in explore.score_distribution(titled).collect()}
    assert dist == {5.0: 1, 3.0: 2}
    cells = explore.score_helpfulness_counts(titled)
    assert cells.agg(F.sum("count")).first()[0] == 7
    freq = {r["score"]: r["count"] for r in explore.score_frequency(cells).collect()}
    assert freq == {5.0: 2, 3.0: 2}


def test_top_reviewers_keeps_null_user_last_on_ties(spark):
    titled = _small(spark)
    rows = explore.top_reviewers(titled, 10).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r["user_id"], r["count"]) for r in rows] == [("U1", 2), ("U3", 2), (None, 2), ("U2", 1)]


def test_pivot_leaves_missing_cells_null(spark):
    titled = _small(spark)
    pivot = {r["year"]: r for r in explore.score_year_pivot(explore.score_year_counts(titled)).collect()}
    assert pivot[2005]["score_5"] == 1 and pivot[2005]["score_3"] is None
    assert pivot[2006]["score_3"] == 2


def test_density_has_no_rows_for_a_single_point(spark):
    titled = _small(spark).where(F.col("user_id") == "U1").where(F.col("profile_name").isNotNull())
    cells = explore.score_helpfulness_counts(titled)
    assert density.joint_density(cells).count() == 0
    assert density.marginal_density(cells).count() == 0


def test_marginal_density_integrates_to_about_one(spark, sf001):
    curve = exploration.score_helpfulness_marginal_density(spark, sf001).toPandas()
    for _, part in curve.groupby("axis"):
        part = part.sort_values("i")
        step = part["value"].iloc[1] - part["value"].iloc[0]
        assert abs(part["density"].sum() * step - 1.0) < 0.05


def test_approximate_sketches_stay_within_bounds(spark, sf001):
    approx = exploration.approx_distinct_reviewers_per_product(spark, sf001).toPandas()
    exact = duck(sf001, "SELECT product_id, count(DISTINCT user_id) AS e FROM movie_reviews "
                        "WHERE product_id IS NOT NULL GROUP BY 1")
    m = approx.merge(exact, on="product_id")
    rel = (m["reviewers_approx"] - m["e"]).abs() / m["e"].where(m["e"] > 0, 1)
    assert rel.mean() <= 0.05 and (rel <= 0.15).mean() >= 0.99
    q = exploration.approx_review_quartiles(spark, sf001).toPandas()
    assert set(q["column"]) == {"score", "helpfulness_agreed", "helpfulness_reviewed"}
    assert (q["p25"] <= q["p50"]).all() and (q["p50"] <= q["p75"]).all()


def test_whole_exploration_job_matches_its_parts(spark, sf001):
    out = exploration.review_exploration(spark, sf001).toPandas()
    names = set(out["summary"])
    for expected in ("score_distribution", "score_frequency", "helpfulness_frequency", "top_reviewers",
                     "top_products", "score_year_counts", "score_helpfulness_joint_density",
                     "score_helpfulness_marginal_density", "score_year_pivot_score_5"):
        assert expected in names
    dist = out[out["summary"] == "score_distribution"]
    alone = exploration.score_distribution(spark, sf001).toPandas()
    assert sorted(dist["value"]) == sorted(alone["count"].astype(float))
    assert (out["summary"] == "score_helpfulness_joint_density").sum() == 100 * 100
