"""Parsing the product dump: one block per ``Id`` line.

Lines are stripped; a record starts at each line beginning ``Id``. Every
other line takes the first rule that matches:

* begins ``similar``: the similar items, white-space tokens after the first two;
* contains ``cutomer:`` (the format's own spelling): one embedded review whose
  tokens 3, 5, 7 and 9 are customer id, rating, votes and helpful votes;
* begins ``|``: one category path, kept whole;
* contains a colon: an attribute, key before the first colon and value from
  two characters after it, stripped and ASCII only, the last repeat winning;
* anything else is ignored.

Lines are classified with column expressions, records found with the
block-wise running maximum of :mod:`reviewlens.operators.framing`, and each
record gathered by one aggregate keyed on the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.arrays import last_per_key, source_lines
from reviewlens.functions.scalar import is_integer_text, parse_long, strip_non_ascii, strip_ws
from reviewlens.operators.framing import assign_records
from reviewlens.schemas import PRODUCT_COLUMNS

# Attribute keys that the record layout uses for framing, not as attributes.
IGNORED_KEYS = ("Total items", "reviews")


def _tokens(s: Column) -> Column:
    return F.split(s, r"[ \t\n\x0B\f\r]+")


def classified_lines(lines: DataFrame, clean=strip_non_ascii) -> DataFrame:
    """Line table to ``(dump_file, record, id, line_no, kind, s, key, value, tokens)``
    for the lines inside records, with values passed through ``clean``."""
    s = strip_ws(F.col("line"))
    colon = F.instr(s, ":")
    kind = (F.when(s.startswith("Id"), "id")
            .when(s.startswith("similar"), "similar")
            .when(s.contains("cutomer:"), "review")
            .when(s.startswith("|"), "path")
            .when(colon > 0, "attr")
            .otherwise("other"))
    rest = clean(strip_ws(F.expr("substring(_s, _colon + 2)")))
    base = lines.select("dump_file", "line_no", s.alias("_s"), colon.alias("_colon"),
                        kind.alias("kind"))
    start = F.when(F.col("kind") == "id", F.struct(F.col("line_no").alias("start_line"),
                                                    rest.alias("id")))
    framed = assign_records(base, start).where(F.col("record").isNotNull())
    return framed.select(
        "dump_file", F.col("record.start_line").alias("record"), F.col("record.id").alias("id"),
        "line_no", "kind", F.col("_s").alias("s"),
        F.when(F.col("kind") == "attr", F.expr("substring(_s, 1, _colon - 1)")).alias("key"),
        F.when(F.col("kind") == "attr", rest).alias("value"),
        F.when(F.col("kind").isin("similar", "review"), _tokens(F.col("_s"))).alias("tokens"))


def _embedded_review(tokens: Column) -> Column:
    return F.struct(F.get(tokens, 2).alias("customer_id"),
                    parse_long(F.get(tokens, 4)).alias("rating"),
                    parse_long(F.get(tokens, 6)).alias("votes"),
                    parse_long(F.get(tokens, 8)).alias("helpful"))


def _ordered(kind: str, value: Column) -> Column:
    """Values of one kind of line in line order; null when the record has none."""
    items = F.sort_array(F.collect_list(
        F.when(F.col("kind") == kind, F.struct(F.col("line_no"), value.alias("v")))))
    return F.when(F.size(items) > 0, F.transform(items, lambda x: x["v"]))


def product_records(lines: DataFrame, clean=strip_non_ascii, places: dict[str, str] | None = None) -> DataFrame:
    """One row per product block: ``dump_file, record, id, attributes`` (map of
    the colon-rule keys, ``Total items`` and ``reviews`` excluded), ``similar_items``,
    ``categories``, ``reviews`` and, for the attributes in ``places``,
    ``source_lines``. One aggregate per record (a single shuffle)."""
    c = classified_lines(lines, clean)
    is_attr = (F.col("kind") == "attr") & ~F.col("key").isin(*IGNORED_KEYS)
    similar = F.slice(F.col("tokens"), 3, 1 << 30)
    return c.groupBy("dump_file", "record").agg(
        F.first("id", ignorenulls=True).alias("id"),
        last_per_key(F.collect_list(F.when(is_attr, F.struct("line_no", "key", "value")))).alias("attributes"),
        F.max_by(similar, F.when(F.col("kind") == "similar", F.col("line_no"))).alias("similar_items"),
        _ordered("path", F.col("s")).alias("categories"),
        _ordered("review", _embedded_review(F.col("tokens"))).alias("reviews"), *source_lines(places))


def type_product_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    a = F.col("attributes")
    return records.select(
        *keep,
        a["ASIN"].alias("product_id"), F.col("categories"), a["group"].alias("product_group"),
        F.col("reviews"), parse_long(a["salesrank"]).alias("sales_rank"),
        F.col("similar_items"), a["title"].alias("title"))


def ingest_product_lines(lines: DataFrame, keep_file: bool = False) -> DataFrame:
    """The typed nested product table from a dump line table (one row per block)."""
    keep = ("dump_file",) if keep_file else ()
    return type_product_records(product_records(lines), keep).select(*keep, *PRODUCT_COLUMNS)


def product_attributes(lines: DataFrame) -> DataFrame:
    """``(id, attribute, value)``: colon-rule attributes of each block plus ``id``."""
    c = classified_lines(lines)
    own_id = F.col("kind") == "id"
    return (c.where(own_id | (F.col("kind") == "attr") & ~F.col("key").isin(*IGNORED_KEYS))
            .select("dump_file", "record", "id", "line_no", F.when(own_id, "id").otherwise(F.col("key")).alias("attribute"),
                    F.when(own_id, F.col("id")).otherwise(F.col("value")).alias("value"))
            .groupBy("dump_file", "record", "id", "attribute").agg(F.max_by("value", "line_no").alias("value"))
            .select("id", "attribute", "value"))


def product_similar_items(lines: DataFrame) -> DataFrame:
    r = product_records(lines)
    return r.select("id", F.posexplode("similar_items").alias("p", "item")).select(
        "id", (F.col("p") + 1).cast("int").alias("position"), "item")


def product_category_paths(lines: DataFrame) -> DataFrame:
    r = product_records(lines)
    return r.select("id", F.posexplode("categories").alias("p", "path")).select(
        "id", (F.col("p") + 1).cast("int").alias("position"), "path")


def product_embedded_reviews(lines: DataFrame) -> DataFrame:
    r = product_records(lines)
    return r.select("id", F.posexplode("reviews").alias("p", "r")).select(
        "id", (F.col("p") + 1).cast("int").alias("position"), "r.customer_id", "r.rating",
        "r.votes", "r.helpful")


def product_staging_records(lines: DataFrame) -> DataFrame:
    """Staged form: ``attributes`` (with ``id``, without ``categories``),
    ``similar_items``, ``categories`` and ``reviews``."""
    r = product_records(lines)
    base = F.map_filter("attributes", lambda k, v: k != "categories")
    # A later "id:" attribute line overrides the block's Id value.
    attrs = F.when(F.map_contains_key(base, "id"), base).otherwise(
        F.map_concat(F.create_map(F.lit("id"), F.col("id")), base))
    return r.select(attrs.alias("attributes"), "similar_items", "categories", "reviews")


def staged_product_json(staged: DataFrame) -> DataFrame:
    """One flat JSON object per block: attributes at top level, arrays beside
    them, absent fields omitted."""
    attrs = F.to_json("attributes")
    arrays = F.to_json(F.struct("similar_items", "categories", "reviews"))
    body_a = F.expr("substring(to_json(attributes), 2, length(to_json(attributes)) - 2)")
    body_b = F.substring(arrays, 2, 1 << 30)
    joined = F.when(F.length(arrays) <= 2, attrs).otherwise(
        F.when(F.length(body_a) > 0, F.concat(F.lit("{"), body_a, F.lit(","), body_b))
        .otherwise(arrays))
    return staged.select(joined.alias("value"))


def product_dump_validation(lines: DataFrame) -> DataFrame:
    c = classified_lines(lines)
    tokens = F.col("tokens")
    stated = F.get(tokens, 1)
    similar_bad = (F.col("kind") == "similar") & (
        ~F.coalesce(is_integer_text(stated), F.lit(False))
        | (parse_long(stated) != F.size(tokens) - 2))
    review_bad = (F.col("kind") == "review") & ~(
        F.coalesce(is_integer_text(F.get(tokens, 4)), F.lit(False))
        & F.coalesce(is_integer_text(F.get(tokens, 6)), F.lit(False))
        & F.coalesce(is_integer_text(F.get(tokens, 8)), F.lit(False)))
    ignored = (F.col("kind") == "other") & (F.col("s") != "")
    per_line = c.agg(F.count(F.when(similar_bad, 1)).alias("similar_count_mismatch"),
                     F.count(F.when(review_bad, 1)).alias("embedded_review_bad_number"),
                     F.count(F.when(ignored, 1)).alias("ignored_line"))
    has_asin = (c.groupBy("dump_file", "record")
                .agg(F.max(((F.col("kind") == "attr") & (F.col("key") == "ASIN")).cast("int")).alias("a"))
                .agg(F.count(F.when(F.col("a") == 0, 1)).alias("missing_asin")))
    names = ["similar_count_mismatch", "embedded_review_bad_number", "ignored_line"]
    rows = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("count")) for n in names]
    part = per_line.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return part.unionByName(has_asin.select(F.lit("missing_asin").alias("check_name"),
                                            F.col("missing_asin").alias("count")))


# Check SQL (DuckDB): the expected result for the product dump, with a per-file window.
_PRODUCT_LINES_SQL = r"""
WITH l AS (
  SELECT dump_file, line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
  FROM product_dump_lines),
k AS (
  SELECT *, strpos(s, ':') AS colon,
    CASE WHEN starts_with(s, 'Id') THEN 'id' WHEN starts_with(s, 'similar') THEN 'similar'
         WHEN contains(s, 'cutomer:') THEN 'review' WHEN starts_with(s, '|') THEN 'path'
         WHEN strpos(s, ':') > 0 THEN 'attr' ELSE 'other' END AS kind
  FROM l),
v AS (
  SELECT *, regexp_replace(regexp_replace(substr(s, colon + 2), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                           '[^\x00-\x7F]', '', 'g') AS rest,
         regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') AS tokens
  FROM k),
r AS (
  SELECT *, max(CASE WHEN kind = 'id' THEN line_no END)
              OVER (PARTITION BY dump_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record
  FROM v),
c AS (
  SELECT r.*, i.rest AS id FROM r JOIN r i
    ON i.dump_file = r.dump_file AND i.line_no = r.record),
attrs AS (
  SELECT dump_file, record, id, substr(s, 1, colon - 1) AS key, arg_max(rest, line_no) AS value
  FROM c WHERE kind = 'attr' AND substr(s, 1, colon - 1) NOT IN ('Total items', 'reviews')
  GROUP BY ALL)
"""

PRODUCT_ATTRIBUTES_SQL = _PRODUCT_LINES_SQL + """
SELECT id, key AS attribute, value FROM attrs
UNION ALL
SELECT id, 'id', id FROM c WHERE kind = 'id'
"""

PRODUCT_SIMILAR_ITEMS_SQL = _PRODUCT_LINES_SQL + """
, last_similar AS (
  SELECT dump_file, record, id, arg_max(tokens, line_no) AS tokens FROM c WHERE kind = 'similar' GROUP BY ALL)
SELECT id, CAST(p - 2 AS INTEGER) AS position, tokens[p] AS item
FROM (SELECT id, tokens, unnest(generate_series(3, len(tokens))) AS p FROM last_similar WHERE len(tokens) >= 3)
"""

PRODUCT_CATEGORY_PATHS_SQL = _PRODUCT_LINES_SQL + """
SELECT id, CAST(row_number() OVER (PARTITION BY dump_file, record ORDER BY line_no) AS INTEGER) AS position,
       s AS path
FROM c WHERE kind = 'path'
"""

PRODUCT_EMBEDDED_REVIEWS_SQL = _PRODUCT_LINES_SQL + r"""
SELECT id, CAST(row_number() OVER (PARTITION BY dump_file, record ORDER BY line_no) AS INTEGER) AS position,
       tokens[3] AS customer_id,
       CASE WHEN regexp_matches(tokens[5], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(tokens[5] AS BIGINT) END AS rating,
       CASE WHEN regexp_matches(tokens[7], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(tokens[7] AS BIGINT) END AS votes,
       CASE WHEN regexp_matches(tokens[9], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(tokens[9] AS BIGINT) END AS helpful
FROM c WHERE kind = 'review'
"""

PRODUCT_DUMP_VALIDATION_SQL = _PRODUCT_LINES_SQL + r"""
SELECT 'similar_count_mismatch' AS check_name,
       count(*) FILTER (WHERE kind = 'similar' AND (NOT coalesce(regexp_matches(tokens[2], '^\s*[+-]?[0-9]+\s*$'), false)
                        OR TRY_CAST(tokens[2] AS BIGINT) <> len(tokens) - 2)) AS count FROM c
UNION ALL
SELECT 'embedded_review_bad_number',
       count(*) FILTER (WHERE kind = 'review' AND NOT (
         coalesce(regexp_matches(tokens[5], '^\s*[+-]?[0-9]+\s*$'), false)
         AND coalesce(regexp_matches(tokens[7], '^\s*[+-]?[0-9]+\s*$'), false)
         AND coalesce(regexp_matches(tokens[9], '^\s*[+-]?[0-9]+\s*$'), false))) FROM c
UNION ALL
SELECT 'ignored_line', count(*) FILTER (WHERE kind = 'other' AND s <> '') FROM c
UNION ALL
SELECT 'missing_asin', count(*) FROM (
  SELECT dump_file, record FROM c GROUP BY ALL
  HAVING count(*) FILTER (WHERE kind = 'attr' AND substr(s, 1, colon - 1) = 'ASIN') = 0)
"""

_PRODUCT_ROWS_SQL = _PRODUCT_LINES_SQL + r"""
, rec AS (SELECT DISTINCT dump_file, record FROM c),
a AS (
  SELECT dump_file, record,
         max(value) FILTER (WHERE key = 'ASIN') AS product_id,
         max(value) FILTER (WHERE key = 'group') AS product_group,
         max(value) FILTER (WHERE key = 'salesrank') AS salesrank,
         max(value) FILTER (WHERE key = 'title') AS title
  FROM attrs GROUP BY ALL),
lists AS (
  SELECT dump_file, record,
    list(s ORDER BY line_no) FILTER (WHERE kind = 'path') AS categories,
    list(struct_pack(customer_id := tokens[3],
      rating := CASE WHEN regexp_matches(tokens[5], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(tokens[5] AS BIGINT) END,
      votes := CASE WHEN regexp_matches(tokens[7], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(tokens[7] AS BIGINT) END,
      helpful := CASE WHEN regexp_matches(tokens[9], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(tokens[9] AS BIGINT) END)
      ORDER BY line_no) FILTER (WHERE kind = 'review') AS reviews,
    arg_max(tokens[3:], line_no) FILTER (WHERE kind = 'similar') AS similar_items
  FROM c GROUP BY ALL),
p AS (
  SELECT rec.dump_file, a.product_id,
    CASE WHEN len(lists.categories) > 0 THEN lists.categories END AS categories, a.product_group,
    CASE WHEN len(lists.reviews) > 0 THEN lists.reviews END AS reviews,
    CASE WHEN regexp_matches(a.salesrank, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(a.salesrank) AS BIGINT) END AS sales_rank,
    lists.similar_items, a.title
  FROM rec LEFT JOIN a USING (dump_file, record) LEFT JOIN lists USING (dump_file, record))
"""

INGEST_PRODUCT_DUMP_SQL = _PRODUCT_ROWS_SQL + """
SELECT product_id, categories, product_group, reviews, sales_rank, similar_items, title FROM p
"""

INGEST_PRODUCT_DUMP_WITH_FILE_SQL = _PRODUCT_ROWS_SQL + """
SELECT dump_file, product_id, categories, product_group, reviews, sales_rank, similar_items, title FROM p
"""

STAGE_PRODUCT_DUMP_JSON_SQL = _PRODUCT_ROWS_SQL + """
, am AS (
  SELECT dump_file, record, list(struct_pack(k := key, v := value)) AS entries
  FROM attrs WHERE key <> 'categories' GROUP BY ALL),
ids AS (SELECT DISTINCT dump_file, record, id FROM c)
SELECT CASE WHEN list_contains(list_transform(coalesce(am.entries, []), lambda e: e.k), 'id')
            THEN map_from_entries(am.entries)
            ELSE map_from_entries(list_concat([struct_pack(k := 'id', v := ids.id)], coalesce(am.entries, [])))
       END AS attributes,
       lists.similar_items,
       CASE WHEN len(lists.categories) > 0 THEN lists.categories END AS categories,
       CASE WHEN len(lists.reviews) > 0 THEN lists.reviews END AS reviews
FROM ids LEFT JOIN am USING (dump_file, record) LEFT JOIN lists USING (dump_file, record)
"""
