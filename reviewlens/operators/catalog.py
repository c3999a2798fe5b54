"""Summaries of the product catalog: groups, embedded ratings, similar-item
links, top-level categories and titles shared by several products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def catalog_group_summary(products: DataFrame) -> DataFrame:
    n_reviews = F.when(F.col("reviews").isNotNull(), F.size("reviews")).otherwise(F.lit(0))
    return products.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.count(F.when(F.col("sales_rank") > 0, 1)).alias("ranked_listings"),
        F.count(F.when(F.col("categories").isNotNull(), 1)).alias("with_categories"),
        F.sum(n_reviews).cast("bigint").alias("embedded_reviews"))


def embedded_review_rating_counts(products: DataFrame) -> DataFrame:
    r = products.select(F.explode("reviews").alias("r"))
    return r.groupBy(F.col("r.rating").alias("rating")).agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("r.votes"), F.lit(0)).cast("bigint").alias("votes_sum"),
        F.coalesce(F.sum("r.helpful"), F.lit(0)).cast("bigint").alias("helpful_sum"))


def similar_items_in_catalog(products: DataFrame) -> DataFrame:
    """Each similar-item link, and whether the linked product is listed.

    A left join against the distinct listed ids, so links to unlisted
    products are kept with ``listed = false``.
    """
    links = (products.select("product_id", F.posexplode("similar_items").alias("pos", "item"))
             .select("product_id", (F.col("pos") + 1).cast("int").alias("position"), "item")
             .distinct())
    listed = products.select(F.col("product_id").alias("item")).distinct().withColumn("listed", F.lit(True))
    return (links.join(listed, "item", "left")
            .select("product_id", "position", "item",
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def top_level_category(path):
    """Text between a path's first and second pipe (or after the first if alone)."""
    rest = F.substring(path, F.instr(path, "|") + 1, 1 << 30)
    return F.substring_index(rest, "|", 1)


def category_top_level_counts(products: DataFrame) -> DataFrame:
    paths = products.select("product_id", F.explode("categories").alias("path"))
    return (paths.groupBy(top_level_category(F.col("path")).alias("top_level"))
            .agg(F.count(F.lit(1)).alias("paths"),
                 F.countDistinct("product_id").alias("products")))


def category_depth_counts(products: DataFrame) -> DataFrame:
    """Category paths and products per top-level category and path depth
    (the number of pipe-separated levels)."""
    paths = products.select("product_id", F.explode("categories").alias("path"))
    depth = (F.length("path") - F.length(F.regexp_replace("path", r"\|", ""))).cast("int")
    return (paths.groupBy(top_level_category(F.col("path")).alias("top_level"), depth.alias("depth"))
            .agg(F.count(F.lit(1)).alias("paths"), F.countDistinct("product_id").alias("products")))


def path_ancestors(path: Column) -> Column:
    """A category path and every beginning of it that ends before a ``|``, the empty one left out."""
    levels = F.split(path, r"\|", -1)
    beginnings = F.transform(levels, lambda _, i: F.array_join(F.slice(levels, F.lit(1), i + 1), "|"))
    return F.filter(beginnings, lambda p: p != "")


def category_tree_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products, reviews and mean score of every category at every level.

    Reviews are summed per product before they meet the categories, so neither
    a popular product nor a top category gathers review rows in one task.
    """
    members = (products.select("product_id", F.explode("categories").alias("path"))
               .select("product_id", F.explode(path_ancestors(F.col("path"))).alias("category")).distinct())
    score = F.when(~F.isnan("score"), F.col("score").cast("double"))
    reviewed = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.count(score).alias("scored"), F.sum(score).alias("total"))
    return members.join(reviewed, "product_id", "left").groupBy("category").agg(
        F.count("product_id").alias("products"), F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"),
        (F.sum("total") / F.nullif(F.sum("scored"), F.lit(0))).alias("mean_score"))


def reviewer_catalog_overlap(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product group: embedded catalog reviews written by customers who
    also wrote movie reviews, and the number of such customers.

    A left semi join of embedded reviews against the distinct reviewer ids,
    then one grouped count.
    """
    reviewers = reviews.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("customer_id")).distinct()
    embedded = products.select("product_group", F.explode("reviews").alias("r")).select(
        "product_group", F.col("r.customer_id").alias("customer_id"))
    return (embedded.join(reviewers, "customer_id", "left_semi")
            .groupBy("product_group")
            .agg(F.countDistinct("customer_id").alias("reviewers"),
                 F.count(F.lit(1)).alias("embedded_reviews")))


def duplicate_title_products(products: DataFrame) -> DataFrame:
    """Titles held by two or more distinct product ids, with those ids sorted."""
    pairs = products.where(F.col("title").isNotNull()).select("title", "product_id").distinct()
    return (pairs.groupBy("title")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sort_array(F.collect_list("product_id")).alias("product_ids"))
            .where(F.col("product_count") >= 2))


CATALOG_GROUP_SUMMARY_SQL = """
SELECT product_group, count(*) AS listings, count(DISTINCT product_id) AS distinct_products,
       count(*) FILTER (WHERE sales_rank > 0) AS ranked_listings,
       count(*) FILTER (WHERE categories IS NOT NULL) AS with_categories,
       CAST(coalesce(sum(coalesce(len(reviews), 0)), 0) AS BIGINT) AS embedded_reviews
FROM product_catalog GROUP BY product_group
"""

EMBEDDED_REVIEW_RATING_COUNTS_SQL = """
WITH r AS (SELECT unnest(reviews) AS r FROM product_catalog WHERE reviews IS NOT NULL)
SELECT r.rating AS rating, count(*) AS count,
       CAST(coalesce(sum(r.votes), 0) AS BIGINT) AS votes_sum,
       CAST(coalesce(sum(r.helpful), 0) AS BIGINT) AS helpful_sum
FROM r GROUP BY 1
"""

SIMILAR_ITEMS_IN_CATALOG_SQL = """
WITH links AS (
  SELECT DISTINCT product_id, CAST(pos AS INTEGER) AS position, similar_items[pos] AS item
  FROM (SELECT product_id, similar_items, generate_subscripts(similar_items, 1) AS pos
        FROM product_catalog WHERE similar_items IS NOT NULL))
SELECT l.product_id, l.position, l.item,
       EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.item) AS listed
FROM links l
"""

CATEGORY_TOP_LEVEL_COUNTS_SQL = """
WITH paths AS (SELECT product_id, unnest(categories) AS path FROM product_catalog
               WHERE categories IS NOT NULL),
t AS (SELECT product_id,
             split_part(substr(path, strpos(path, '|') + 1), '|', 1) AS top_level FROM paths)
SELECT top_level, count(*) AS paths, count(DISTINCT product_id) AS products FROM t GROUP BY 1
"""

DUPLICATE_TITLE_PRODUCTS_SQL = """
WITH pairs AS (SELECT DISTINCT title, product_id FROM product_catalog WHERE title IS NOT NULL)
SELECT title, count(*) AS product_count, list_sort(list(product_id)) AS product_ids
FROM pairs GROUP BY title HAVING count(*) >= 2
"""

CATEGORY_DEPTH_COUNTS_SQL = """
WITH paths AS (SELECT product_id, unnest(categories) AS path FROM product_catalog
               WHERE categories IS NOT NULL)
SELECT split_part(substr(path, strpos(path, '|') + 1), '|', 1) AS top_level,
       CAST(length(path) - length(replace(path, '|', '')) AS INTEGER) AS depth,
       count(*) AS paths, count(DISTINCT product_id) AS products
FROM paths GROUP BY 1, 2
"""

REVIEWER_CATALOG_OVERLAP_SQL = """
WITH e AS (SELECT product_group, unnest(reviews).customer_id AS customer_id FROM product_catalog
           WHERE reviews IS NOT NULL)
SELECT product_group, count(DISTINCT customer_id) AS reviewers, count(*) AS embedded_reviews
FROM e WHERE customer_id IN (SELECT user_id FROM movie_reviews WHERE user_id IS NOT NULL)
GROUP BY product_group
"""

CATEGORY_TREE_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT product_id, unnest(categories) AS path FROM product_catalog),
c AS (SELECT DISTINCT product_id, path[1:i - 1] AS category
      FROM (SELECT product_id, path, unnest(range(1, length(path) + 2)) AS i FROM p)
      WHERE (i = length(path) + 1 OR path[i] = '|') AND i > 1),
r AS (SELECT product_id, CASE WHEN NOT isnan(score) THEN CAST(score AS DOUBLE) END AS score, 1 AS n FROM movie_reviews)
SELECT category, count(DISTINCT c.product_id) AS products, CAST(count(n) AS BIGINT) AS review_count, avg(score) AS mean_score
FROM c LEFT JOIN r ON r.product_id = c.product_id GROUP BY category
"""
