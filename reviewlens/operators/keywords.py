"""Words that set a product's reviews apart from those of other products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root


def distinct_words(text: Column) -> Column:
    """The distinct words of a text: runs of letters of any script, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))


def product_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per product the ``k`` words of the highest weight ``(1 + ln r) * ln(P / p)``:
    ``r`` reviews of the product have the word, as do those of ``p`` of all ``P``
    products. Words of every product weigh nothing and are left out.

    Reviews are counted per product and word before the shuffle, so a product
    with very many reviews sends each word once per task.
    """
    checkpoint_root(reviews.sparkSession)
    words = reviews.where("product_id IS NOT NULL").select("product_id", F.explode(distinct_words(F.col("text"))).alias("word"))
    # Read three times from here on.
    counts = words.groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("reviews")).checkpoint()
    n_products = counts.agg(F.count_distinct("product_id")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("products"))
    weight = F.round((1 + F.log("reviews")) * F.log(F.lit(n_products) / F.col("products")), 6)
    weighed = counts.join(spread, "word").withColumn("weight", weight).where("weight > 0")
    best = Window.partitionBy("product_id").orderBy(F.desc("weight"), "word")
    return (weighed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("product_id", "position", "word", "reviews", "weight"))


PRODUCT_KEYWORDS_SQL = r"""
WITH w AS (SELECT product_id, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word
           FROM movie_reviews WHERE product_id IS NOT NULL AND text IS NOT NULL),
c AS (SELECT product_id, word, count(*) AS reviews FROM w GROUP BY ALL),
s AS (SELECT word, count(*) AS products FROM c GROUP BY ALL),
t AS (SELECT product_id, word, reviews,
             round((1 + ln(reviews)) * ln((SELECT count(DISTINCT product_id) FROM c) / products), 6) AS weight
      FROM c JOIN s USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY weight DESC, word) AS position FROM t WHERE weight > 0)
SELECT product_id, CAST(position AS INTEGER) AS position, word, reviews, weight FROM r WHERE position <= 10
"""
