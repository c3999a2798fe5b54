"""Movies behind product titles: the same movie is often listed once per edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: From the left, a round or square bracket up to the next closing one of its kind. Unclosed ones do not match.
BRACKETED = r"\([^)]*\)|\[[^\]]*\]"
WHITE_SPACE = r"\p{IsWhite_Space}+"


def movie_name(title: Column) -> Column:
    """A title without bracketed parts such as ``[VHS]``, in lower case and with
    single spaces. A title that is all brackets keeps them; null or blank gives null."""
    def tidy(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), WHITE_SPACE, " "))

    plain, whole = tidy(F.regexp_replace(title, BRACKETED, "")), tidy(title)
    return F.when(plain != "", plain).when(whole != "", whole)


def edition_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and mean score per movie over all its reviewed editions.

    Reviews are summed per product before they meet the catalog, so a very
    popular product is one row by then. A product counts once per movie however
    often it is listed, and for each movie if it is listed under several.
    """
    score = F.when(~F.isnan("score"), F.col("score").cast("double"))
    counted = reviews.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(score).alias("total"), F.count(score).alias("scored"))
    names = products.select("product_id", movie_name(F.col("title")).alias("movie")).where("movie IS NOT NULL").distinct()
    return names.join(counted, "product_id").groupBy("movie").agg(
        F.array_sort(F.collect_list("product_id")).alias("product_ids"), F.sum("reviews").alias("review_count"),
        F.try_divide(F.sum("total"), F.sum("scored")).alias("mean_score"))
