"""Parsing the review dump: eight ``key: value`` lines per review.

Lines are stripped of surrounding white space. A line without a colon
(blank lines included) ends the current record, as does the end of the file;
records with no fields give no row. The key is the text before the first
colon and the value starts two characters after it (so ``k:`` gives ``''``
and ``k:abc`` gives ``bc``); non-ASCII characters are deleted from values and
a repeated key keeps its last value.

Records are runs of colon lines, found with the block-wise running maximum of
:mod:`reviewlens.operators.framing`. Fields are then gathered with one hash
aggregate per record (``max_by`` on the line number), which combines on the
map side, so no per-record arrays are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.arrays import last_per_key, source_lines
from reviewlens.functions.scalar import (epoch_to_timestamp, parse_float, split_helpfulness,
                                         strip_non_ascii, strip_ws)
from reviewlens.operators.framing import assign_records
from reviewlens.schemas import REVIEW_COLUMNS, REVIEW_DUMP_KEYS


def review_fields(lines: DataFrame, clean=strip_non_ascii) -> DataFrame:
    """One row per field line: ``(dump_file, record, line_no, key, value)``,
    with values passed through ``clean``.

    ``record`` is the line number of the line that opened the record's run
    (0 for a run at the start of the file).
    """
    s = strip_ws(F.col("line"))
    colon = F.instr(s, ":")
    parsed = lines.select("dump_file", "line_no", s.alias("_s"), colon.alias("_colon"))
    framed = assign_records(parsed, F.when(F.col("_colon") == 0, F.col("line_no")),
                            before_first=F.lit(0).cast("bigint"))
    return framed.where(F.col("_colon") > 0).select(
        "dump_file", "record", "line_no",
        F.expr("substring(_s, 1, _colon - 1)").alias("key"),
        clean(F.expr("substring(_s, _colon + 2)")).alias("value"))


def _last(key: str):
    return F.max_by(F.col("value"), F.when(F.col("key") == key, F.col("line_no")))


def raw_review_records(lines: DataFrame, clean=strip_non_ascii, places: dict[str, str] | None = None) -> DataFrame:
    """One row per record with the eight dump keys as string columns (null when
    absent) and, for the keys in ``places``, ``source_lines``."""
    return (review_fields(lines, clean).groupBy("dump_file", "record")
            .agg(*[_last(k).alias(name) for name, k in REVIEW_DUMP_KEYS.items()], *source_lines(places)))


def type_review_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type the eight raw string columns into the nine review columns.

    Bad values become null, never an error.
    """
    agreed, reviewed = split_helpfulness(F.col("helpfulness"))
    return raw.select(
        *keep,
        F.col("product_id"), F.col("profile_name"), F.col("summary"), F.col("text"),
        F.col("user_id"),
        parse_float(F.col("score")).alias("score"),
        agreed.alias("helpfulness_agreed"), reviewed.alias("helpfulness_reviewed"),
        epoch_to_timestamp(F.col("time")).alias("reviewed_at"))


def ingest_review_lines(lines: DataFrame, keep_file: bool = False) -> DataFrame:
    """The typed review table from a dump line table (one row per record)."""
    keep = ("dump_file",) if keep_file else ()
    return type_review_records(raw_review_records(lines), keep).select(*keep, *REVIEW_COLUMNS)


def review_field_maps(lines: DataFrame) -> DataFrame:
    """One row per record: ``fields``, every key of the record mapped to its
    last value, unknown keys included and absent keys omitted."""
    return (review_fields(lines).groupBy("dump_file", "record")
            .agg(last_per_key(F.collect_list(F.struct("line_no", "key", "value"))).alias("fields"))
            .select("fields"))


def review_type_failures(lines: DataFrame) -> DataFrame:
    """Per typed field: records carrying the key and those whose value fails to convert."""
    raw = raw_review_records(lines)
    agreed, reviewed = split_helpfulness(F.col("helpfulness"))
    checks = {
        "review/score": (F.col("score"), parse_float(F.col("score")).isNull()),
        "review/helpfulness": (F.col("helpfulness"), agreed.isNull() | reviewed.isNull()),
        "review/time": (F.col("time"), epoch_to_timestamp(F.col("time")).isNull()),
    }
    aggs = []
    for i, (_, (raw_col, failed)) in enumerate(checks.items()):
        aggs += [F.count(raw_col).alias(f"p{i}"),
                 F.count(F.when(raw_col.isNotNull() & failed, 1)).alias(f"f{i}")]
    one = raw.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("field"), F.col(f"p{i}").alias("present"),
                     F.col(f"f{i}").alias("failed")) for i, name in enumerate(checks)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Check SQL (DuckDB): the expected result for the review dump, with a per-file window.
_REVIEW_FIELDS_SQL = r"""
WITH l AS (
  SELECT dump_file, line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
  FROM review_dump_lines),
c AS (SELECT *, strpos(s, ':') AS colon FROM l),
r AS (
  SELECT *, coalesce(max(CASE WHEN colon = 0 THEN line_no END)
                     OVER (PARTITION BY dump_file ORDER BY line_no ROWS UNBOUNDED PRECEDING), 0) AS record
  FROM c),
f AS (
  SELECT dump_file, record, line_no, substr(s, 1, colon - 1) AS key,
         regexp_replace(substr(s, colon + 2), '[^\x00-\x7F]', '', 'g') AS value
  FROM r WHERE colon > 0),
rec AS (
  SELECT dump_file, record,
    arg_max(value, line_no) FILTER (WHERE key = 'product/productId') AS product_id,
    arg_max(value, line_no) FILTER (WHERE key = 'review/userId') AS user_id,
    arg_max(value, line_no) FILTER (WHERE key = 'review/profileName') AS profile_name,
    arg_max(value, line_no) FILTER (WHERE key = 'review/helpfulness') AS helpfulness,
    arg_max(value, line_no) FILTER (WHERE key = 'review/score') AS score,
    arg_max(value, line_no) FILTER (WHERE key = 'review/time') AS time,
    arg_max(value, line_no) FILTER (WHERE key = 'review/summary') AS summary,
    arg_max(value, line_no) FILTER (WHERE key = 'review/text') AS text
  FROM f GROUP BY dump_file, record),
typed AS (
  SELECT product_id, profile_name, summary, text, user_id,
    TRY_CAST(trim(score) AS FLOAT) AS score,
    CASE WHEN regexp_matches(split_part(helpfulness, '/', 1), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(split_part(helpfulness, '/', 1)) AS INTEGER) END AS helpfulness_agreed,
    CASE WHEN len(string_split(helpfulness, '/')) >= 2
          AND regexp_matches(split_part(helpfulness, '/', 2), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(split_part(helpfulness, '/', 2)) AS INTEGER) END AS helpfulness_reviewed,
    CASE WHEN regexp_matches(time, '^\s*[+-]?[0-9]+\s*$')
          AND TRY_CAST(trim(time) AS HUGEINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(TRY_CAST(trim(time) AS BIGINT) * 1000000) END AS reviewed_at,
    score AS raw_score, helpfulness AS raw_helpfulness, time AS raw_time
  FROM rec)
"""

INGEST_REVIEW_DUMP_SQL = _REVIEW_FIELDS_SQL + """
SELECT product_id, profile_name, summary, text, user_id, score, helpfulness_agreed,
       helpfulness_reviewed, reviewed_at FROM typed
"""

REVIEW_TYPE_FAILURES_SQL = _REVIEW_FIELDS_SQL + """
SELECT 'review/score' AS field, count(raw_score) AS present,
       count(*) FILTER (WHERE raw_score IS NOT NULL AND score IS NULL) AS failed FROM typed
UNION ALL
SELECT 'review/helpfulness', count(raw_helpfulness),
       count(*) FILTER (WHERE raw_helpfulness IS NOT NULL
                        AND (helpfulness_agreed IS NULL OR helpfulness_reviewed IS NULL)) FROM typed
UNION ALL
SELECT 'review/time', count(raw_time),
       count(*) FILTER (WHERE raw_time IS NOT NULL AND reviewed_at IS NULL) FROM typed
"""

INGEST_REVIEW_DUMP_WITH_FILE_SQL = _REVIEW_FIELDS_SQL.replace(
    "typed AS (\n  SELECT product_id,", "typed AS (\n  SELECT dump_file, product_id,") + """
SELECT dump_file, product_id, profile_name, summary, text, user_id, score, helpfulness_agreed,
       helpfulness_reviewed, reviewed_at FROM typed
"""

STAGE_REVIEW_DUMP_JSON_SQL = _REVIEW_FIELDS_SQL + """
, last AS (SELECT dump_file, record, key, arg_max(value, line_no) AS value FROM f GROUP BY ALL)
SELECT map_from_entries(list(struct_pack(k := key, v := value))) AS fields
FROM last GROUP BY dump_file, record
"""
