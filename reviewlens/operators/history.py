"""What was known of a user and a product when each review was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewlens.operators.features import rating_interactions

MICROS_PER_DAY = 86_400_000_000


def earlier_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and time: ``n`` and ``total``, the number and the sum of the
    key's scores at strictly earlier times.

    Ratings are first summed per time. Running sums are taken within days, and
    over the totals of days, so no window group grows with a key's ratings,
    however popular it is: one holds the times of a day, the other the days.
    """
    day = F.floor(F.unix_micros("reviewed_at") / MICROS_PER_DAY)
    times = (ratings.groupBy(key, "reviewed_at").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("double")).alias("total"))
             .withColumn("day", day))
    days = times.groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    over_days, in_day = Window.partitionBy(key).orderBy("day"), Window.partitionBy(key, "day").orderBy("reviewed_at")
    carried = days.select(key, "day", before("n", over_days).alias("days_n"), before("total", over_days).alias("days_total"))
    within = times.select(key, "day", "reviewed_at", before("n", in_day).alias("day_n"), before("total", in_day).alias("day_total"))
    return within.join(carried, [key, "day"]).select(
        key, "reviewed_at", (F.col("days_n") + F.col("day_n")).alias("n"), (F.col("days_total") + F.col("day_total")).alias("total"))


def rating_history(reviews: DataFrame) -> DataFrame:
    """Every rating with the earlier reviews of its user and of its product:
    their number and mean score (null without any). Ratings of the same time
    don't count for each other, so no feature looks ahead."""
    ratings = rating_interactions(reviews)
    found = ratings
    for key, name in (("user_id", "user"), ("product_id", "product")):
        earlier = earlier_ratings(ratings, key).select(
            key, "reviewed_at", F.col("n").alias(f"{name}_reviews"),
            F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias(f"{name}_mean_score"))
        found = found.join(earlier, [key, "reviewed_at"])
    return found.select("user_id", "product_id", "score", "reviewed_at", "user_reviews", "user_mean_score",
                        "product_reviews", "product_mean_score")


RATING_HISTORY_SQL = """
SELECT user_id, product_id, score, reviewed_at,
       count(*) OVER u AS user_reviews, avg(CAST(score AS DOUBLE)) OVER u AS user_mean_score,
       count(*) OVER p AS product_reviews, avg(CAST(score AS DOUBLE)) OVER p AS product_mean_score
FROM movie_reviews
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND reviewed_at IS NOT NULL
WINDOW u AS (PARTITION BY user_id ORDER BY reviewed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       p AS (PARTITION BY product_id ORDER BY reviewed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
