"""Cutting line tables into multi-line records.

A line table has one row per text line: ``(dump_file, line_no, line)``.
Records are runs of lines that begin at a *start* line and run up to the next
one. Each line's record is the latest start at or before it in its file,
which is a running maximum in line order.

A running maximum over a whole file would put the file in one task, and one
file can hold a large share of the data. So lines are cut into fixed blocks
of line numbers: the running maximum is taken within each block, and a small
table with one row per block carries the last start of earlier blocks into
blocks that begin mid-record (itself computed within super-blocks of blocks,
then across super-blocks). Every window group is bounded, whatever the file
size, and the result does not depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16
SUPER_BLOCKS = 1 << 16

# ASCII white space as Python's str.strip() removes it.
LEADING_WS = r"^[ \t\n\x0B\f\r]+"


def assign_records(lines: DataFrame, start_key: Column, before_first: Column | None = None,
                   block_lines: int = BLOCK_LINES, super_blocks: int = SUPER_BLOCKS,
                   name: str = "record") -> DataFrame:
    """Add column ``name``: the ``start_key`` of the latest start line at or
    before each line of the same file.

    ``start_key`` is non-null exactly on start lines; it may be a struct whose
    first field is ``line_no``, so that payload (such as a record id) travels
    with the start. Lines before a file's first start get ``before_first``
    (null by default).

    Three bounded steps: a running maximum within blocks of ``block_lines``
    lines; a running maximum of block results within super-blocks of
    ``super_blocks`` blocks; and one over super-blocks per file. Every window
    group is bounded by one of the two sizes, however large a file is.
    """
    keyed = (lines.withColumn("_start", start_key)
             .withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines))))
    in_block = Window.partitionBy("dump_file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_local", F.max("_start").over(in_block))
    # One row per block holding its last start; partial aggregation keeps this shuffle tiny.
    last = (keyed.groupBy("dump_file", "_block").agg(F.max("_start").alias("_last"))
            .withColumn("_super", F.floor(F.col("_block") / F.lit(super_blocks))))
    earlier_in_super = Window.partitionBy("dump_file", "_super").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    per_super = last.groupBy("dump_file", "_super").agg(F.max("_last").alias("_slast"))
    earlier_super = Window.partitionBy("dump_file").orderBy("_super").rowsBetween(
        Window.unboundedPreceding, -1)
    super_carry = per_super.select("dump_file", "_super", F.max("_slast").over(earlier_super).alias("_scarry"))
    carry = (last.select("dump_file", "_block", "_super",
                         F.max("_last").over(earlier_in_super).alias("_bcarry"))
             .join(super_carry, ["dump_file", "_super"], "left")
             .select("dump_file", "_block", F.greatest("_bcarry", "_scarry").alias("_carry")))
    record = F.coalesce(F.col("_local"), F.col("_carry"))
    if before_first is not None:
        record = F.coalesce(record, before_first)
    return (local.join(carry, ["dump_file", "_block"], "left")
            .withColumn(name, record)
            .drop("_start", "_block", "_local", "_carry"))


def without_cr(line: Column) -> Column:
    """The line without a trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, "\r$", "")


def frame_records(lines: DataFrame, first_key: str, block_lines: int = BLOCK_LINES,
                  super_blocks: int = SUPER_BLOCKS) -> DataFrame:
    """One row per record starting at a line whose left-trimmed text begins
    with ``first_key``: ``(dump_file, start_line, line_count, lines)``.

    Lines keep their blanks and padding (only a trailing CR is removed);
    lines before a file's first start are dropped.
    """
    text = without_cr(F.col("line"))
    is_start = F.regexp_replace(text, LEADING_WS, "").startswith(first_key)
    framed = assign_records(lines, F.when(is_start, F.col("line_no")), None, block_lines, super_blocks)
    return (framed.where(F.col("record").isNotNull())
            .groupBy("dump_file", F.col("record").alias("start_line"))
            .agg(F.sort_array(F.collect_list(F.struct("line_no", text.alias("text")))).alias("_l"))
            .select("dump_file", "start_line", F.size("_l").cast("int").alias("line_count"),
                    F.transform("_l", lambda x: x["text"]).alias("lines")))


# Check SQL (DuckDB): the expected result for framing, with the per-file window that is fine at test scale.
FRAME_RECORDS_SQL_TEMPLATE = r"""
WITH l AS (
  SELECT dump_file, line_no, regexp_replace(line, '\r$', '') AS text FROM {table}),
s AS (
  SELECT *, max(CASE WHEN starts_with(regexp_replace(text, '^[ \t\n\x0B\f\r]+', ''), '{first_key}')
                     THEN line_no END)
              OVER (PARTITION BY dump_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_line
  FROM l)
SELECT dump_file, start_line, CAST(count(*) AS INTEGER) AS line_count,
       list(text ORDER BY line_no) AS lines
FROM s WHERE start_line IS NOT NULL GROUP BY dump_file, start_line
"""

FRAME_REVIEW_RECORDS_SQL = FRAME_RECORDS_SQL_TEMPLATE.format(
    table="review_dump_lines", first_key="product/productId")
FRAME_PRODUCT_RECORDS_SQL = FRAME_RECORDS_SQL_TEMPLATE.format(
    table="product_dump_lines", first_key="Id")
