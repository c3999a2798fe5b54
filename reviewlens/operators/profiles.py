"""Per-product, per-reviewer and per-year activity profiles, data-quality
findings on the review table, and sketches for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.scalar import review_year
from reviewlens.operators.explore import listings
from reviewlens.schemas import REVIEW_COLUMNS

#: Into how many parts a join deals the reviewers of one product.
PRODUCT_SHARES = 32


def _valid_score():
    s = F.col("score")
    return F.when(s.isNotNull() & ~F.isnan(s), s.cast("double"))


def product_review_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, votes, mean score and first and last review per listed product.

    Reviews are summed up before the catalog join, so a very popular product
    reaches it as one row; a product listed twice counts its reviews twice.
    """
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(_valid_score()).alias("scored_count"),
        F.avg(_valid_score()).alias("avg_score"),
        F.coalesce(F.sum("helpfulness_agreed"), F.lit(0)).cast("bigint").alias("agreed_sum"),
        F.coalesce(F.sum("helpfulness_reviewed"), F.lit(0)).cast("bigint").alias("reviewed_sum"),
        F.min("reviewed_at").alias("first_reviewed_at"),
        F.max("reviewed_at").alias("last_reviewed_at"))
    times = lambda name: (F.col(name) * F.col("listings")).alias(name)
    return per_product.join(listings(products, "title"), "product_id").select(
        "product_id", "title", times("review_count"), times("scored_count"), "avg_score",
        times("agreed_sum"), times("reviewed_sum"), "first_reviewed_at", "last_reviewed_at")


def reviewer_activity(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, products, mean score and votes per reviewer, listed products only.

    Reviews are summed up per reviewer and product before the catalog join,
    which deals the reviewers of each product, however many, to several tasks.
    """
    pairs = reviews.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(_valid_score()).alias("scored"), F.sum(_valid_score()).alias("score_sum"),
        F.sum("helpfulness_agreed").alias("agreed"),
        F.min("reviewed_at").alias("first_at"), F.max("reviewed_at").alias("last_at"))
    total = lambda name: F.sum(F.col(name) * F.col("listings"))
    pairs = pairs.withColumn("share", F.pmod(F.xxhash64("user_id"), F.lit(PRODUCT_SHARES)).cast("int"))
    listed = listings(products).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SHARES - 1))))
    return pairs.join(listed, ["product_id", "share"]).groupBy("user_id").agg(
        total("n").alias("review_count"),
        F.count(F.lit(1)).alias("distinct_products"),
        F.try_divide(total("score_sum"), total("scored")).alias("avg_score"),
        F.coalesce(total("agreed"), F.lit(0)).cast("bigint").alias("agreed_sum"),
        F.min("first_at").alias("first_reviewed_at"),
        F.max("last_at").alias("last_reviewed_at"))


def yearly_review_activity(titled: DataFrame) -> DataFrame:
    return (titled.where(F.col("reviewed_at").isNotNull())
            .groupBy(review_year(F.col("reviewed_at")).alias("year"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.countDistinct("user_id").alias("distinct_users"),
                 F.countDistinct("product_id").alias("distinct_products"),
                 F.avg(_valid_score()).alias("avg_score")))


def unknown_product_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed products that no catalog row lists.

    Reviews are counted before the anti join, so a product with very many of
    them reaches the join as one row.
    """
    return (reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.min("reviewed_at").alias("first_reviewed_at"),
                 F.max("reviewed_at").alias("last_reviewed_at"))
            .join(products.select("product_id"), "product_id", "left_anti"))


def repeated_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    return (reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def approx_distinct_reviewers_per_product(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact review counts and HyperLogLog++ distinct reviewers per product.

    The sketch is mergeable, so partial aggregation keeps the shuffle at one
    small sketch per product and task, however skewed the product is. A 2%
    relative standard deviation (4,096 registers per product) keeps the mean
    error well under 5% and nearly every product within 15%.
    """
    return (reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.approx_count_distinct("user_id", rsd).alias("reviewers_approx")))


def approx_review_quartiles(reviews: DataFrame, columns=("score", "helpfulness_agreed",
                                                          "helpfulness_reviewed"),
                            accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error at most n / accuracy).

    One global aggregate with a mergeable quantile sketch per column, then
    reshaped to one row per column.
    """
    types = dict(reviews.dtypes)
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        ok = v.isNotNull() & (~F.isnan(v) if types[c] in ("float", "double") else F.lit(True))
        val = F.when(ok, v)
        aggs += [F.count(val).alias(f"{c}__n"),
                 F.percentile_approx(val, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    one = reviews.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__q").alias("q")) for c in columns]
    return (one.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.col("r.column").alias("column"), F.col("r.n").alias("n"),
                    F.get(F.col("r.q"), 0).alias("p25"), F.get(F.col("r.q"), 1).alias("p50"),
                    F.get(F.col("r.q"), 2).alias("p75")))


def interaction_matrix_summary(interactions: DataFrame) -> DataFrame:
    """Size and sparsity of the user-product matrix.

    Pairs are counted first (one shuffle on the pair), and users and products
    are counted distinct over the much smaller pair table.
    """
    pairs = interactions.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("copies"))
    totals = pairs.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.countDistinct("user_id").alias("n_users"),
                       F.countDistinct("product_id").alias("n_products"),
                       F.count(F.lit(1)).alias("n_pairs"),
                       F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_pairs"))
    return totals.select(
        "n_rows", "n_users", "n_products", "n_pairs", "repeated_pairs",
        F.when((F.col("n_users") > 0) & (F.col("n_products") > 0),
               F.col("n_pairs").cast("double")
               / (F.col("n_users").cast("double") * F.col("n_products").cast("double")))
        .alias("density"))


_VALID_SCORE_SQL = "CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN CAST(score AS DOUBLE) END"
_TITLED_SQL = """
WITH titled AS (
  SELECT r.*, p.title FROM movie_reviews r JOIN product_catalog p ON r.product_id = p.product_id)
"""

PRODUCT_REVIEW_STATS_SQL = _TITLED_SQL + f"""
SELECT product_id, title, count(*) AS review_count, count({_VALID_SCORE_SQL}) AS scored_count,
       avg({_VALID_SCORE_SQL}) AS avg_score,
       CAST(coalesce(sum(helpfulness_agreed), 0) AS BIGINT) AS agreed_sum,
       CAST(coalesce(sum(helpfulness_reviewed), 0) AS BIGINT) AS reviewed_sum,
       min(reviewed_at) AT TIME ZONE 'UTC' AS first_reviewed_at,
       max(reviewed_at) AT TIME ZONE 'UTC' AS last_reviewed_at
FROM titled GROUP BY product_id, title
"""

REVIEWER_ACTIVITY_SQL = _TITLED_SQL + f"""
SELECT user_id, count(*) AS review_count, count(DISTINCT product_id) AS distinct_products,
       avg({_VALID_SCORE_SQL}) AS avg_score,
       CAST(coalesce(sum(helpfulness_agreed), 0) AS BIGINT) AS agreed_sum,
       min(reviewed_at) AT TIME ZONE 'UTC' AS first_reviewed_at,
       max(reviewed_at) AT TIME ZONE 'UTC' AS last_reviewed_at
FROM titled GROUP BY user_id
"""

YEARLY_REVIEW_ACTIVITY_SQL = _TITLED_SQL + f"""
SELECT CAST(year(reviewed_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS review_count,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT product_id) AS distinct_products,
       avg({_VALID_SCORE_SQL}) AS avg_score
FROM titled WHERE reviewed_at IS NOT NULL GROUP BY 1
"""

UNKNOWN_PRODUCT_REVIEWS_SQL = """
SELECT product_id, count(*) AS review_count,
       min(reviewed_at) AT TIME ZONE 'UTC' AS first_reviewed_at,
       max(reviewed_at) AT TIME ZONE 'UTC' AS last_reviewed_at
FROM movie_reviews r
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = r.product_id)
GROUP BY product_id
"""

REPEATED_REVIEW_ROWS_SQL = """
SELECT product_id, profile_name, summary, text, user_id, score, helpfulness_agreed,
       helpfulness_reviewed, reviewed_at AT TIME ZONE 'UTC' AS reviewed_at, count(*) AS copies
FROM movie_reviews GROUP BY ALL HAVING count(*) > 1
"""

INTERACTION_MATRIX_SUMMARY_SQL = """
WITH i AS (SELECT user_id, product_id FROM movie_reviews
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
             AND NOT isnan(score) AND reviewed_at IS NOT NULL),
pairs AS (SELECT user_id, product_id, count(*) AS copies FROM i GROUP BY 1, 2)
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products, count(*) AS n_pairs,
       count(*) FILTER (WHERE copies > 1) AS repeated_pairs,
       CASE WHEN count(DISTINCT user_id) > 0 AND count(DISTINCT product_id) > 0
            THEN count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT product_id)::DOUBLE) END AS density
FROM pairs
"""
