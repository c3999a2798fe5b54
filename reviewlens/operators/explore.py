"""Exploration of the typed tables: titled reviews and the summaries drawn
from them (score and helpfulness distributions, year counts, top-k lists).

Each summary keeps its own null rule: some count only rows complete in all
ten titled columns, some only rows with both score and helpful votes, and
some keep null groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.scalar import review_year, strip_ws

TITLED_COLUMNS = ["product_id", "profile_name", "summary", "text", "user_id", "score",
                  "helpfulness_agreed", "helpfulness_reviewed", "reviewed_at", "title"]


def reviews_with_titles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on product_id adding the catalog title.

    A product listed twice doubles its reviews; unknown products drop out.
    No broadcast is forced: the catalog can be large, and adaptive execution
    picks the join and splits the skewed blockbuster partition at run time.
    """
    return reviews.join(products.select("product_id", "title"), "product_id")


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN float) in the given columns, all by default.

    Written as ``isNotNull`` terms, which Parquet scans can push down.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        term = F.col(c).isNotNull()
        if types[c] in ("float", "double"):
            term = term & ~F.isnan(F.col(c))
        cond = cond & term
    return df.where(cond)


def score_distribution(titled: DataFrame) -> DataFrame:
    return complete_rows(titled).groupBy("score").count().orderBy("score")


def score_helpfulness_counts(titled: DataFrame) -> DataFrame:
    """The cell table: rows per (score, helpfulness_agreed), null groups kept."""
    return titled.groupBy("score", "helpfulness_agreed").count()


def _both_keys(cells: DataFrame) -> DataFrame:
    return complete_rows(cells, ["score", "helpfulness_agreed"])


def helpfulness_frequency(cells: DataFrame) -> DataFrame:
    return (_both_keys(cells).groupBy("helpfulness_agreed")
            .agg(F.sum("count").alias("count")))


def score_frequency(cells: DataFrame) -> DataFrame:
    return _both_keys(cells).groupBy("score").agg(F.sum("count").alias("count"))


def score_helpfulness_correlation(cells: DataFrame) -> DataFrame:
    """Pearson r over distinct cells (each counts once) and their number."""
    points = _both_keys(cells)
    x = F.col("score").cast("double")
    y = F.col("helpfulness_agreed").cast("double")
    return points.agg(
        F.when((F.count(F.lit(1)) >= 2) & (F.var_samp(x) > 0) & (F.var_samp(y) > 0),
               F.corr(x, y)).alias("r"),
        F.count(F.lit(1)).alias("n_cells"))


def score_year_counts(titled: DataFrame, scale: float = 0.002) -> DataFrame:
    counts = (complete_rows(titled)
              .groupBy("score", review_year(F.col("reviewed_at")).alias("year"))
              .count())
    return counts.withColumn("bubble_size", F.col("count") * F.lit(float(scale)))


def score_year_pivot(counts: DataFrame, scores=(1.0, 2.0, 3.0, 4.0, 5.0)) -> DataFrame:
    """One row per year, one column per score; a missing cell is null, not 0."""
    cells = [F.sum(F.when(F.col("score") == F.lit(s), F.col("count"))).alias(f"score_{int(s)}")
             for s in scores]
    return counts.groupBy("year").agg(*cells)


def _ranked(df: DataFrame, order: list[Column], k: int, rank_name: str) -> DataFrame:
    """First k rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the numbering window then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name),
                      *df.columns)


def top_reviewers(titled: DataFrame, k: int = 10) -> DataFrame:
    counts = titled.groupBy("user_id").count()
    return _ranked(counts, [F.desc("count"), F.asc_nulls_last("user_id")], k, "rank")


def listings(products: DataFrame, *columns: str) -> DataFrame:
    """How often the catalog lists each product under the same ``columns``."""
    return products.groupBy("product_id", *columns).agg(F.count(F.lit(1)).alias("listings"))


def top_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The products with most complete titled reviews.

    Reviews are counted before the catalog join, so a very popular product
    reaches it as one row; a product listed twice counts its reviews twice.
    """
    counts = complete_rows(reviews).groupBy("product_id").count()
    counts = counts.join(complete_rows(listings(products, "title")), "product_id").select(
        "product_id", "title", (F.col("count") * F.col("listings")).alias("count"))
    return _ranked(counts, [F.desc("count"), F.asc("product_id"), F.asc("title")], k, "rank")


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None,
            position: str = "position") -> DataFrame:
    """The first n rows in a stated order (all columns ascending, nulls first)."""
    order = [F.asc_nulls_first(c) for c in (order_by or df.columns)]
    return _ranked(df, order, n, position)


def helpfulness_ratio_by_score(titled: DataFrame) -> DataFrame:
    """Helpful-vote share per score over titled reviews that received votes.

    Rows need a score (not NaN), a helpful count and at least one vote. Per
    score: reviews, vote sums, the pooled ratio (agreed / reviewed over all
    votes) and the mean of per-review ratios.
    """
    voted = titled.where(F.col("score").isNotNull() & ~F.isnan("score")
                         & F.col("helpfulness_agreed").isNotNull()
                         & (F.col("helpfulness_reviewed") > 0))
    agreed = F.col("helpfulness_agreed").cast("bigint")
    reviewed = F.col("helpfulness_reviewed").cast("bigint")
    return voted.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(agreed).alias("agreed_sum"),
        F.sum(reviewed).alias("reviewed_sum"),
        (F.sum(agreed) / F.sum(reviewed)).alias("pooled_ratio"),
        F.avg(agreed / reviewed).alias("mean_ratio"))


def review_length_by_score(titled: DataFrame) -> DataFrame:
    """Review text length per score over titled reviews with a score and a text.

    Characters count code points of the raw text; words are runs of
    non-white-space characters (``<br />`` tags included, as written).
    """
    rows = titled.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("text").isNotNull())
    body = strip_ws(F.col("text"))
    words = F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, r"[ \t\n\x0B\f\r]+")))
    return rows.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.length("text").cast("double")).alias("avg_chars"),
        F.avg(words.cast("double")).alias("avg_words"))


def score_stddev(test: DataFrame) -> DataFrame:
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    F.stddev_samp(F.col("score").cast("double")).alias("score_stddev"))


# Check SQL (DuckDB): the expected result for the summaries above, over views named after the tables.
TITLED_ROWS_SQL = """
WITH titled AS (
  SELECT r.product_id, r.profile_name, r.summary, r.text, r.user_id, r.score,
         r.helpfulness_agreed, r.helpfulness_reviewed, r.reviewed_at, p.title
  FROM movie_reviews r JOIN product_catalog p ON r.product_id = p.product_id),
complete_titled AS (
  SELECT * FROM titled
  WHERE product_id IS NOT NULL AND profile_name IS NOT NULL AND summary IS NOT NULL
    AND text IS NOT NULL AND user_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
    AND helpfulness_agreed IS NOT NULL AND helpfulness_reviewed IS NOT NULL
    AND reviewed_at IS NOT NULL AND title IS NOT NULL),
cells AS (
  SELECT score, helpfulness_agreed, count(*) AS count FROM titled GROUP BY ALL),
points AS (
  SELECT * FROM cells WHERE score IS NOT NULL AND NOT isnan(score) AND helpfulness_agreed IS NOT NULL)
"""

REVIEWS_WITH_TITLES_SQL = TITLED_ROWS_SQL + """
SELECT product_id, profile_name, summary, text, user_id, score, helpfulness_agreed,
       helpfulness_reviewed, reviewed_at AT TIME ZONE 'UTC' AS reviewed_at, title FROM titled
"""

SCORE_DISTRIBUTION_SQL = TITLED_ROWS_SQL + """
SELECT score, count(*) AS count FROM complete_titled GROUP BY score ORDER BY score
"""

SCORE_HELPFULNESS_COUNTS_SQL = TITLED_ROWS_SQL + "SELECT * FROM cells"

HELPFULNESS_FREQUENCY_SQL = TITLED_ROWS_SQL + """
SELECT helpfulness_agreed, CAST(sum(count) AS BIGINT) AS count FROM points GROUP BY 1
"""

SCORE_FREQUENCY_SQL = TITLED_ROWS_SQL + """
SELECT score, CAST(sum(count) AS BIGINT) AS count FROM points GROUP BY 1
"""

SCORE_HELPFULNESS_CORRELATION_SQL = TITLED_ROWS_SQL + """
SELECT CASE WHEN count(*) >= 2 AND var_samp(score) > 0 AND var_samp(helpfulness_agreed) > 0
            THEN corr(CAST(score AS DOUBLE), CAST(helpfulness_agreed AS DOUBLE)) END AS r,
       count(*) AS n_cells
FROM points
"""

SCORE_YEAR_COUNTS_SQL = TITLED_ROWS_SQL + """
SELECT score, CAST(year(reviewed_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS count,
       CAST(count(*) AS DOUBLE) * 0.002 AS bubble_size
FROM complete_titled GROUP BY 1, 2
"""

SCORE_YEAR_PIVOT_SQL = TITLED_ROWS_SQL + """
, yc AS (SELECT score, CAST(year(reviewed_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS c
         FROM complete_titled GROUP BY 1, 2)
SELECT year,
       CAST(sum(CASE WHEN score = 1 THEN c END) AS BIGINT) AS score_1,
       CAST(sum(CASE WHEN score = 2 THEN c END) AS BIGINT) AS score_2,
       CAST(sum(CASE WHEN score = 3 THEN c END) AS BIGINT) AS score_3,
       CAST(sum(CASE WHEN score = 4 THEN c END) AS BIGINT) AS score_4,
       CAST(sum(CASE WHEN score = 5 THEN c END) AS BIGINT) AS score_5
FROM yc GROUP BY year
"""

TOP_REVIEWERS_SQL = TITLED_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, count(*) AS count
FROM titled GROUP BY user_id
ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_SQL = TITLED_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id, title) AS INTEGER) AS rank,
       product_id, title, count(*) AS count
FROM complete_titled GROUP BY product_id, title
ORDER BY rank LIMIT 10
"""

REVIEWS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, profile_name NULLS FIRST,
         summary NULLS FIRST, text NULLS FIRST, user_id NULLS FIRST, score NULLS FIRST,
         helpfulness_agreed NULLS FIRST, helpfulness_reviewed NULLS FIRST,
         reviewed_at NULLS FIRST) AS INTEGER) AS position,
       product_id, profile_name, summary, text, user_id, score, helpfulness_agreed,
       helpfulness_reviewed, reviewed_at AT TIME ZONE 'UTC' AS reviewed_at
FROM movie_reviews ORDER BY position LIMIT 20
"""

HELPFULNESS_RATIO_BY_SCORE_SQL = TITLED_ROWS_SQL + """
SELECT score, count(*) AS reviews, CAST(sum(helpfulness_agreed) AS BIGINT) AS agreed_sum,
       CAST(sum(helpfulness_reviewed) AS BIGINT) AS reviewed_sum,
       sum(helpfulness_agreed) / sum(helpfulness_reviewed) AS pooled_ratio,
       avg(helpfulness_agreed / helpfulness_reviewed) AS mean_ratio
FROM titled
WHERE score IS NOT NULL AND NOT isnan(score) AND helpfulness_agreed IS NOT NULL
  AND helpfulness_reviewed > 0
GROUP BY score
"""

REVIEW_LENGTH_BY_SCORE_SQL = TITLED_ROWS_SQL + r"""
, b AS (SELECT score, text,
               regexp_replace(text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS body
        FROM titled WHERE score IS NOT NULL AND NOT isnan(score) AND text IS NOT NULL)
SELECT score, count(*) AS reviews, avg(CAST(length(text) AS DOUBLE)) AS avg_chars,
       avg(CAST(CASE WHEN body = '' THEN 0 ELSE len(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+')) END
                AS DOUBLE)) AS avg_words
FROM b GROUP BY score
"""
