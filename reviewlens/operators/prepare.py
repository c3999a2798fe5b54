"""Typing staged JSON lines into the review and product tables.

Each line is parsed with a fixed schema (no inference pass). Values are read
as text and converted with null-on-failure casts, so a bad value never fails
the job. A line that is not a JSON object with at least one field gives no
row; repeated lines give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.scalar import is_integer_text, parse_long
from reviewlens.operators.review_dump import type_review_records
from reviewlens.schemas import EMBEDDED_REVIEW, PRODUCT_COLUMNS, REVIEW_COLUMNS, REVIEW_DUMP_KEYS, STAGED_PRODUCT, STAGED_REVIEW

_STAGED_REVIEW_TEXT = "array<struct<customer_id:string,rating:string,votes:string,helpful:string>>"


def _has_fields(value: Column) -> Column:
    return F.coalesce(F.size(F.json_object_keys(value)) > 0, F.lit(False))


def prepare_reviews(values: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``value`` JSON text per line to the nine typed review columns."""
    parsed = values.where(_has_fields(F.col("value"))).select(
        *keep, F.from_json("value", STAGED_REVIEW).alias("j"))
    raw = parsed.select(*keep, *[F.col("j")[k].alias(name) for name, k in REVIEW_DUMP_KEYS.items()])
    return type_review_records(raw, keep).select(*keep, *REVIEW_COLUMNS)


def integral_long(text: Column) -> Column:
    """A JSON number's text to bigint when it is integral (``5``, ``5.0`` or ``5e2``), else null."""
    # With an exponent, the decimal keeps large values whole and the double keeps tiny fractions.
    number, rough = text.try_cast("decimal(38,18)"), text.try_cast("double")
    exact = text.rlike("[eE]") & (number == F.floor(number)) & (rough == F.floor(rough))
    return (F.when(is_integer_text(text), parse_long(text))
            .when(text.rlike(r"^-?\d+\.0+$"), parse_long(F.substring_index(text, ".", 1)))
            .when(exact, number.try_cast("bigint")))


def prepare_products(values: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``value`` JSON text per line to the seven typed product columns.

    Nested fields are parsed from their raw text only when they are arrays,
    so ``"categories": "0"`` and other wrong shapes give null.
    """
    j = F.col("j")
    parsed = values.where(_has_fields(F.col("value"))).select(
        *keep, F.from_json("value", STAGED_PRODUCT).alias("j"))

    def array_of(text: Column, schema: str) -> Column:
        arr = F.from_json(text, schema)
        return F.when(F.ltrim(text).startswith("["), arr)

    cats = array_of(j["categories"], "array<string>")
    reviews = F.transform(array_of(j["reviews"], _STAGED_REVIEW_TEXT),
                          lambda r: F.struct(r["customer_id"].alias("customer_id"),
                                             integral_long(r["rating"]).alias("rating"),
                                             integral_long(r["votes"]).alias("votes"),
                                             integral_long(r["helpful"]).alias("helpful")))
    out = parsed.select(
        *keep,
        j["ASIN"].alias("product_id"),
        F.when(F.size(cats) > 0, cats).alias("categories"),
        j["group"].alias("product_group"),
        reviews.cast(f"array<{EMBEDDED_REVIEW.simpleString()}>").alias("reviews"),
        parse_long(j["salesrank"]).alias("sales_rank"),
        array_of(j["similar_items"], "array<string>").alias("similar_items"),
        j["title"].alias("title"))
    return out.select(*keep, *PRODUCT_COLUMNS)


def read_staged_products(values: DataFrame) -> DataFrame:
    """Read staged product JSON back into ``attributes, similar_items, categories, reviews``."""
    m = F.from_json("value", "map<string,string>")
    arrays = ("similar_items", "categories", "reviews")
    return values.select(m.alias("m")).select(
        F.map_filter("m", lambda k, v: ~k.isin(*arrays)).alias("attributes"),
        F.from_json(F.col("m")["similar_items"], "array<string>").alias("similar_items"),
        F.from_json(F.col("m")["categories"], "array<string>").alias("categories"),
        F.from_json(F.col("m")["reviews"], f"array<{EMBEDDED_REVIEW.simpleString()}>").alias("reviews"))


PREPARE_REVIEWS_TABLE_SQL = r"""
WITH j AS (
  SELECT value FROM review_json_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND len(json_keys(value)) > 0),
raw AS (
  SELECT value ->> '$."product/productId"' AS product_id, value ->> '$."review/profileName"' AS profile_name,
         value ->> '$."review/summary"' AS summary, value ->> '$."review/text"' AS text,
         value ->> '$."review/userId"' AS user_id, value ->> '$."review/score"' AS score,
         value ->> '$."review/helpfulness"' AS helpfulness, value ->> '$."review/time"' AS time
  FROM j)
SELECT product_id, profile_name, summary, text, user_id,
    TRY_CAST(trim(score) AS FLOAT) AS score,
    CASE WHEN regexp_matches(split_part(helpfulness, '/', 1), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(split_part(helpfulness, '/', 1)) AS INTEGER) END AS helpfulness_agreed,
    CASE WHEN len(string_split(helpfulness, '/')) >= 2
          AND regexp_matches(split_part(helpfulness, '/', 2), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(split_part(helpfulness, '/', 2)) AS INTEGER) END AS helpfulness_reviewed,
    CASE WHEN regexp_matches(time, '^\s*[+-]?[0-9]+\s*$')
          AND TRY_CAST(trim(time) AS HUGEINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(TRY_CAST(trim(time) AS BIGINT) * 1000000) END AS reviewed_at
FROM raw
"""

PREPARE_PRODUCTS_TABLE_SQL = r"""
WITH j AS (
  SELECT value FROM product_json_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND len(json_keys(value)) > 0),
r AS (
  SELECT value,
    CASE WHEN json_type(value, '$.categories') = 'ARRAY'
         THEN json_transform(value -> '$.categories', '["VARCHAR"]') END AS cats,
    CASE WHEN json_type(value, '$.reviews') = 'ARRAY'
         THEN json_transform(value -> '$.reviews',
              '[{"customer_id": "VARCHAR", "rating": "VARCHAR", "votes": "VARCHAR", "helpful": "VARCHAR"}]') END AS revs
  FROM j)
SELECT value ->> '$.ASIN' AS product_id,
  CASE WHEN len(cats) > 0 THEN cats END AS categories,
  value ->> '$.group' AS product_group,
  list_transform(revs, lambda x: struct_pack(
    customer_id := x.customer_id,
    rating := CASE WHEN regexp_matches(x.rating, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x.rating) AS BIGINT)
                   WHEN TRY_CAST(x.rating AS DOUBLE) = floor(TRY_CAST(x.rating AS DOUBLE))
                   THEN CAST(TRY_CAST(x.rating AS DOUBLE) AS BIGINT) END,
    votes := CASE WHEN regexp_matches(x.votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x.votes) AS BIGINT)
                  WHEN TRY_CAST(x.votes AS DOUBLE) = floor(TRY_CAST(x.votes AS DOUBLE))
                  THEN CAST(TRY_CAST(x.votes AS DOUBLE) AS BIGINT) END,
    helpful := CASE WHEN regexp_matches(x.helpful, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(x.helpful) AS BIGINT)
                    WHEN TRY_CAST(x.helpful AS DOUBLE) = floor(TRY_CAST(x.helpful AS DOUBLE))
                    THEN CAST(TRY_CAST(x.helpful AS DOUBLE) AS BIGINT) END)) AS reviews,
  CASE WHEN regexp_matches(value ->> '$.salesrank', '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(trim(value ->> '$.salesrank') AS BIGINT) END AS sales_rank,
  CASE WHEN json_type(value, '$.similar_items') = 'ARRAY'
       THEN json_transform(value -> '$.similar_items', '["VARCHAR"]') END AS similar_items,
  value ->> '$.title' AS title
FROM r
"""
