"""Dumps loaded with their text in any language, and what the default loading deletes.

The typed tables normally hold ASCII text only. Here both dumps are parsed
once with every character kept, together with the line that gave each text
field, and stored; the typed tables and the report of damaged values are then
read from that one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.scalar import strip_non_ascii
from reviewlens.operators import product_dump, review_dump
from reviewlens.schemas import REVIEW_DUMP_KEYS

#: Text fields of the typed tables, with the key that gives them in the dump.
REVIEW_TEXT = {name: REVIEW_DUMP_KEYS[name] for name in ("product_id", "profile_name", "summary", "text", "user_id")}
PRODUCT_TEXT = {"product_id": "ASIN", "product_group": "group", "title": "title"}


def original_reviews(lines: DataFrame) -> DataFrame:
    """The typed review table with all characters kept, plus ``dump_file`` and
    ``source_lines``: per text field, the number of the line that gave it."""
    raw = review_dump.raw_review_records(lines, clean=lambda value: value, places=REVIEW_TEXT)
    return review_dump.type_review_records(raw, ("dump_file", "source_lines"))


def original_products(lines: DataFrame) -> DataFrame:
    """The typed product table with all characters kept, plus ``dump_file`` and ``source_lines``."""
    records = product_dump.product_records(lines, clean=lambda value: value, places=PRODUCT_TEXT)
    return product_dump.type_product_records(records, ("dump_file", "source_lines"))


def damaged_values(typed: DataFrame, dump: str, columns: dict[str, str]) -> DataFrame:
    """One row per record and text field whose value loses characters when only ASCII is kept."""
    values = F.array(*[F.struct(F.col("source_lines")[name].alias("line_no"), F.lit(name).alias("column_name"),
                                F.col(name).alias("original")) for name in columns])
    found = typed.select("dump_file", F.explode(values).alias("v")).select(F.lit(dump).alias("dump"), "dump_file", "v.*")
    return found.withColumn("loaded", strip_non_ascii(F.col("original"))).where("loaded <> original")


DAMAGED_VALUES_SQL = r"""
WITH l AS (
  SELECT 'review' AS dump, dump_file, line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
  FROM review_dump_lines
  UNION ALL
  SELECT 'product', dump_file, line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
  FROM product_dump_lines),
r AS (
  SELECT *, strpos(s, ':') AS colon,
         count(CASE WHEN dump = 'review' AND strpos(s, ':') = 0 OR dump = 'product' AND starts_with(s, 'Id') THEN 1 END)
           OVER (PARTITION BY dump, dump_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record
  FROM l),
k (dump, key, column_name) AS (VALUES
  ('review', 'product/productId', 'product_id'), ('review', 'review/profileName', 'profile_name'),
  ('review', 'review/summary', 'summary'), ('review', 'review/text', 'text'), ('review', 'review/userId', 'user_id'),
  ('product', 'ASIN', 'product_id'), ('product', 'group', 'product_group'), ('product', 'title', 'title')),
v AS (
  SELECT r.dump, dump_file, line_no, column_name, substr(s, colon + 2) AS value,
         row_number() OVER (PARTITION BY r.dump, dump_file, record, column_name ORDER BY line_no DESC) AS age
  FROM r JOIN k ON k.dump = r.dump AND k.key = substr(s, 1, colon - 1)
  WHERE colon > 0 AND (r.dump = 'review' OR record > 0 AND NOT contains(s, 'cutomer:'))),
o AS (
  SELECT dump, dump_file, line_no, column_name,
         CASE WHEN dump = 'review' THEN value
              ELSE regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') END AS original
  FROM v WHERE age = 1)
SELECT *, regexp_replace(original, '[^\x00-\x7F]', '', 'g') AS loaded
FROM o WHERE regexp_matches(original, '[^\x00-\x7F]')
"""
