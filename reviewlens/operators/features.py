"""Model inputs: rating interactions, id indices, the ALS and FM datasets,
reproducible splits, the sparse design matrix and label scaling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.scalar import review_year_text, utc_text
from reviewlens.operators.explore import complete_rows
from reviewlens.operators.ranking import global_positions

INTERACTION_COLUMNS = ["user_id", "product_id", "score", "reviewed_at"]
FM_COLUMNS = ["user_id", "product_id", "score", "helpfulness_agreed", "helpfulness_reviewed",
              "reviewed_at"]


def rating_interactions(reviews: DataFrame, context: tuple[str, ...] = ()) -> DataFrame:
    """User, product, score and time (plus ``context`` columns), complete rows only."""
    cols = INTERACTION_COLUMNS + [c for c in context if c not in INTERACTION_COLUMNS]
    return complete_rows(reviews.select(*cols))


def index_ids(df: DataFrame, columns=("user_id", "product_id")) -> DataFrame:
    """Dense indices per column: most frequent first, ties by value in code-point order.

    ``(column, value, frequency, index)``. Built as a distributed table (no
    labels held on the driver), so it scales to any number of distinct ids.
    """
    out = None
    for c in columns:
        freq = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
        ranked = global_positions(freq, [F.desc("frequency"), F.asc("value")], "index")
        part = ranked.select(F.lit(c).alias("column"), "value", "frequency",
                             F.col("index").cast("double").alias("index"))
        out = part if out is None else out.unionByName(part)
    return out


def attach_indices(df: DataFrame, index: DataFrame, columns=("user_id", "product_id")) -> DataFrame:
    """Add ``<column>_index`` for each column from an index table (inner joins)."""
    for c in columns:
        idx = index.where(F.col("column") == c).select(F.col("value").alias(c),
                                                        F.col("index").alias(f"{c}_index"))
        df = df.join(idx, c)
    return df


def als_dataset(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Indexed interactions joined to titles. Indices are assigned before the
    join, so reviews of unlisted products still shape them.

    The two joins by product stand apart, with the one by user between them:
    adaptive execution splits a very popular product only in a join that is
    followed by a shuffle on another key, or by none.
    """
    inter = rating_interactions(reviews)
    indexed = attach_indices(inter, index_ids(inter), ("product_id", "user_id"))
    return indexed.join(products.select("product_id", "title"), "product_id").select(
        "user_id", "product_id", "user_id_index", "product_id_index", "score", "reviewed_at", "title")


def fm_dataset(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Complete reviews with helpful votes, joined to rank and group, defaults filled."""
    rows = complete_rows(reviews.select(*FM_COLUMNS))
    joined = rows.join(products.select("product_id", "sales_rank", "product_group"), "product_id")
    return joined.select(
        "user_id", "product_id", "score", "helpfulness_agreed", "helpfulness_reviewed", "reviewed_at",
        F.coalesce(F.col("sales_rank"), F.lit(-1).cast("bigint")).alias("sales_rank"),
        F.coalesce(F.col("product_group"), F.lit("Nothing")).alias("product_group"),
        review_year_text(F.col("reviewed_at")).alias("review_year"))


def hash_side(seed: str = "0", threshold: str = "9999999a") -> Column:
    """'train' when the first 8 hex digits of MD5(seed|user|product|UTC time) sort below
    ``threshold`` (about 60%), else 'test'. Equal keys land on the same side on any cluster."""
    key = F.concat_ws("|", F.lit(seed), F.col("user_id"), F.col("product_id"),
                      utc_text(F.col("reviewed_at")))
    return F.when(F.substring(F.md5(key), 1, 8) < F.lit(threshold), "train").otherwise("test")


def random_split(df: DataFrame, weights=(0.6, 0.4), seed: int = 0,
                 keys: list[str] | None = None) -> list[DataFrame]:
    """Disjoint parts of approximately the given proportions.

    With ``keys``, a seeded hash of the key columns picks each row's part, so
    the parts are the same on any cluster and equal keys stay together;
    otherwise Spark's ``randomSplit`` (which depends on the input's order).
    """
    if not keys:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]), F.lit(1_000_000))
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 1.0 if i == len(weights) - 1 else lo + w / total
        cond = (bucket >= int(round(lo * 1_000_000))) & (bucket < int(round(hi * 1_000_000)))
        parts.append(df.where(cond))
        lo = hi
    return parts


def hash_split(df: DataFrame, seed: str = "0") -> DataFrame:
    return df.withColumn("side", hash_side(seed))


def exact_split(df: DataFrame, test_size: float = 0.4, seed: int = 42,
                row_id: str | None = None) -> DataFrame:
    """Shuffled holdout of exactly ``ceil(test_size * n)`` test rows.

    Rows are ordered by a seeded hash of all their columns (then by the
    columns themselves), so the choice is reproducible for any partitioning;
    rows equal in every column are interchangeable, which also lets a large
    group of copies be split across tasks. The first rows in that order are
    the test side. ``row_id``, when named, keeps each row's position.
    """
    cols = df.columns
    n = df.count()
    n_test = math.ceil(test_size * n)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]))
    ranked = global_positions(keyed, [F.col("_h")] + [F.asc_nulls_first(c) for c in cols], "_pos",
                              split_ties=True)
    out = ranked.withColumn("side", F.when(F.col("_pos") < n_test, "test").otherwise("train"))
    if row_id:
        out = out.withColumnRenamed("_pos", row_id)
    return out.drop("_h", "_pos")


def inner_split_side(seed: int = 7, train_ratio: float = 0.75) -> Column:
    """A seeded hash split of training rows into fitting and validation parts."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id_index"), F.col("product_id_index"),
                               F.col("reviewed_at"), F.col("score")), F.lit(10000))
    return F.when(bucket < int(train_ratio * 10000), "fit").otherwise("validate")


def design_entries(df: DataFrame, columns: list[str], row_id: str = "row_id") -> DataFrame:
    """Long form of the sparse design matrix: ``(row_id, feature, x)``.

    A string column gives feature ``column=value`` worth 1; a numeric column
    gives feature ``column`` worth its value.
    """
    types = dict(df.dtypes)
    items = []
    for c in columns:
        if types[c] == "string":
            items.append(F.struct(F.concat(F.lit(c + "="), F.col(c)).alias("feature"),
                                  F.lit(1.0).alias("x")))
        else:
            items.append(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")))
    return df.select(row_id, F.explode(F.array(*items)).alias("e")).select(
        row_id, "e.feature", "e.x")


def design_vocabulary(entries: DataFrame) -> DataFrame:
    """``(feature, feature_index, nonzero_rows, value_sum)``, indexed by name in code-point order."""
    totals = entries.groupBy("feature").agg(
        F.count(F.when(F.col("x") != 0, 1)).alias("nonzero_rows"),
        F.sum("x").alias("value_sum"))
    ranked = global_positions(totals, [F.asc("feature")], "feature_index")
    return ranked.select("feature", F.col("feature_index").cast("int").alias("feature_index"),
                         "nonzero_rows", "value_sum")


def train_statistics(split: DataFrame, column: str = "score") -> tuple[float, float]:
    """Training mean and population deviation of a column (a deviation of 0 counts as 1).

    One aggregate; two scalars reach the driver.
    """
    row = (split.where(F.col("side") == "train")
           .agg(F.avg(F.col(column).cast("double")).alias("m"),
                F.stddev_pop(F.col(column).cast("double")).alias("s")).first())
    mean = row["m"] if row["m"] is not None else 0.0
    sd = row["s"] if row["s"] else 1.0
    return float(mean), float(sd)


def standardize_label(split: DataFrame, column: str = "score") -> DataFrame:
    mean, sd = train_statistics(split, column)
    return split.withColumns({
        f"{column}_z": (F.col(column).cast("double") - F.lit(mean)) / F.lit(sd),
        "train_mean": F.lit(mean), "train_sd": F.lit(sd)})


RATING_INTERACTIONS_SQL = """
SELECT user_id, product_id, score, reviewed_at AT TIME ZONE 'UTC' AS reviewed_at FROM movie_reviews
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
  AND reviewed_at IS NOT NULL
"""

_INTERACTIONS_SQL = """
WITH i AS (
  SELECT user_id, product_id, score, reviewed_at FROM movie_reviews
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
    AND reviewed_at IS NOT NULL),
idx AS (
  SELECT 'user_id' AS column, value, frequency,
         CAST(row_number() OVER (ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS index
  FROM (SELECT user_id AS value, count(*) AS frequency FROM i GROUP BY 1)
  UNION ALL
  SELECT 'product_id', value, frequency,
         CAST(row_number() OVER (ORDER BY frequency DESC, value) - 1 AS DOUBLE)
  FROM (SELECT product_id AS value, count(*) AS frequency FROM i GROUP BY 1)),
als AS (
  SELECT i.user_id, i.product_id, u.index AS user_id_index, p.index AS product_id_index, i.score,
         i.reviewed_at, c.title
  FROM i JOIN idx u ON u.column = 'user_id' AND u.value = i.user_id
         JOIN idx p ON p.column = 'product_id' AND p.value = i.product_id
         JOIN product_catalog c ON c.product_id = i.product_id),
split AS (
  SELECT *, CASE WHEN substr(md5(concat_ws('|', '0', user_id, product_id,
                     strftime(reviewed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'))), 1, 8) < '9999999a'
                 THEN 'train' ELSE 'test' END AS side
  FROM als)
"""

ID_INDEXING_SQL = _INTERACTIONS_SQL + "SELECT * FROM idx"

ALS_DATASET_SQL = _INTERACTIONS_SQL + """
SELECT user_id, product_id, user_id_index, product_id_index, score,
       reviewed_at AT TIME ZONE 'UTC' AS reviewed_at, title FROM als
"""

HASH_HOLDOUT_SPLIT_SQL = _INTERACTIONS_SQL + """
SELECT user_id, product_id, user_id_index, product_id_index, score,
       reviewed_at AT TIME ZONE 'UTC' AS reviewed_at, title, side FROM split
"""

TEST_SCORE_STDDEV_SQL = _INTERACTIONS_SQL + """
SELECT count(*) AS n_test, stddev_samp(CAST(score AS DOUBLE)) AS score_stddev FROM split WHERE side = 'test'
"""

SPLIT_PREVIEW_SQL = _INTERACTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY user_id_index NULLS FIRST, product_id_index NULLS FIRST,
         reviewed_at NULLS FIRST, score NULLS FIRST, title NULLS FIRST) AS INTEGER) AS position,
       user_id_index, product_id_index, score, reviewed_at AT TIME ZONE 'UTC' AS reviewed_at, title
FROM split WHERE side = 'train' ORDER BY position LIMIT 20
"""

ALS_COLD_START_ROWS_SQL = _INTERACTIONS_SQL + """
, t AS (
  SELECT s.*,
    NOT EXISTS (SELECT 1 FROM split x WHERE x.side = 'train' AND x.user_id_index = s.user_id_index) AS cu,
    NOT EXISTS (SELECT 1 FROM split x WHERE x.side = 'train' AND x.product_id_index = s.product_id_index) AS ci
  FROM split s WHERE side = 'test')
SELECT count(*) AS n_test, count(*) FILTER (WHERE cu) AS n_cold_user,
       count(*) FILTER (WHERE ci) AS n_cold_item, count(*) FILTER (WHERE cu OR ci) AS n_cold FROM t
"""

STANDARDIZED_LABELS_SQL = _INTERACTIONS_SQL + """
, st AS (SELECT avg(CAST(score AS DOUBLE)) AS m,
                CASE WHEN coalesce(stddev_pop(CAST(score AS DOUBLE)), 0) = 0 THEN 1.0
                     ELSE stddev_pop(CAST(score AS DOUBLE)) END AS sd
         FROM split WHERE side = 'train')
SELECT user_id, product_id, reviewed_at AT TIME ZONE 'UTC' AS reviewed_at, score, side,
       (score - m) / sd AS score_z, m AS train_mean, sd AS train_sd
FROM split, st
"""

USER_MEAN_BASELINE_RMSE_SQL = _INTERACTIONS_SQL + """
, um AS (SELECT user_id, avg(CAST(score AS DOUBLE)) AS m FROM split WHERE side = 'train' GROUP BY 1),
t AS (SELECT s.score, um.m, um.m IS NULL AS cold, coalesce(um.m, 0.0) AS pred
      FROM split s LEFT JOIN um ON um.user_id = s.user_id WHERE s.side = 'test')
SELECT count(*) AS n_test, count(*) FILTER (WHERE cold) AS n_cold,
       sqrt(avg(pow(pred - score, 2))) AS rmse,
       sqrt(avg(pow(pred - score, 2)) FILTER (WHERE NOT cold)) AS rmse_warm
FROM t
"""

_FM_DATASET_SQL = """
WITH r AS (
  SELECT user_id, product_id, score, helpfulness_agreed, helpfulness_reviewed, reviewed_at
  FROM movie_reviews
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
    AND helpfulness_agreed IS NOT NULL AND helpfulness_reviewed IS NOT NULL AND reviewed_at IS NOT NULL),
fm AS (
  SELECT r.user_id, r.product_id, r.score, r.helpfulness_agreed, r.helpfulness_reviewed,
         r.reviewed_at AT TIME ZONE 'UTC' AS reviewed_at,
         coalesce(c.sales_rank, -1) AS sales_rank, coalesce(c.product_group, 'Nothing') AS product_group,
         lpad(CAST(year(r.reviewed_at AT TIME ZONE 'UTC') AS VARCHAR), 4, '0') AS review_year
  FROM r JOIN product_catalog c ON c.product_id = r.product_id)
"""

FM_DATASET_SQL = _FM_DATASET_SQL + "SELECT * FROM fm"

SCORE_DISTRIBUTION_BY_GROUP_SQL = _FM_DATASET_SQL + """
SELECT product_group, score, count(*) AS count FROM fm GROUP BY 1, 2
"""

FM_DESIGN_MATRIX_SQL = _FM_DATASET_SQL + """
, e AS (
  SELECT 'user_id=' || user_id AS feature, 1.0 AS x FROM fm
  UNION ALL SELECT 'product_id=' || product_id, 1.0 FROM fm
  UNION ALL SELECT 'sales_rank', CAST(sales_rank AS DOUBLE) FROM fm
  UNION ALL SELECT 'product_group=' || product_group, 1.0 FROM fm)
SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS feature_index,
       count(*) FILTER (WHERE x <> 0) AS nonzero_rows, sum(x) AS value_sum
FROM e GROUP BY feature
"""

FM_FIXED_FACTOR_PREDICTIONS_SQL = _FM_DATASET_SQL + """
, names AS (
  SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS i
  FROM (SELECT DISTINCT 'user_id=' || user_id AS feature FROM fm
        UNION SELECT DISTINCT 'product_id=' || product_id FROM fm)),
f AS (SELECT feature, ((i % 5) - 2) / 8.0 AS w,
             (((i + 0) % 3) - 1) / 8.0 AS v0, (((i + 1) % 3) - 1) / 8.0 AS v1,
             (((i + 2) % 3) - 1) / 8.0 AS v2, (((i + 3) % 3) - 1) / 8.0 AS v3 FROM names)
SELECT fm.user_id, fm.product_id, fm.score,
       0.5 + u.w + p.w + u.v0 * p.v0 + u.v1 * p.v1 + u.v2 * p.v2 + u.v3 * p.v3 AS prediction
FROM fm JOIN f u ON u.feature = 'user_id=' || fm.user_id
        JOIN f p ON p.feature = 'product_id=' || fm.product_id
"""
