"""Pieces shared by the corpus operators: intermediate tables, word counts in
SQL, and places of pattern matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import scratch_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and
    return a scan of it, so later steps neither recompute it nor depend on
    files of one executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: A found span; ``before`` is the text just ahead of it. Sorts by start, then kind.
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,before:string>>"
CONTEXT_CHARS = 40


#: Items of an array that are gone through at once.
PART = 256


def in_parts(items: Column) -> Column:
    """An array cut into arrays of ``PART`` items."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PART).cast("int")))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(items, i * PART + 1, F.lit(PART)))


def collect_along(items: Column, start: Column, kind: str, step) -> Column:
    """Go through ``items`` with a running state and join the arrays of type
    ``kind`` that ``step(state, item)`` returns beside the next state.

    Each part of the items collects into an array of its own, so the time stays
    in proportion to the number of items.
    """
    def one(acc, item):
        state, found = step(acc["state"], item)
        return F.struct(state.alias("state"), F.concat(acc["found"], found).alias("found"))

    def part(acc, some):
        begin = F.struct(acc["state"].alias("state"), F.array().cast(kind).alias("found"))
        # Not bound, as that would copy all that was found so far for every part.
        return F.aggregate(F.array(F.aggregate(some, begin, one)), acc, lambda before, done: F.struct(
            done["state"].alias("state"), F.concat(before["found"], F.array(done["found"])).alias("found")))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<{kind}>").alias("found"))
    return F.aggregate(in_parts(items), begin, part, lambda acc: F.flatten(acc["found"]))


def match_spans(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` whose value passes
    ``keep``, as ``SPANS``: places in code points, end exclusive.

    The places follow from the lengths of the matches and of the text between
    them, so the whole computation stays in SQL functions.
    """
    def step(at, pair):
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return end, F.when(keep(pair["value"]), F.array(span)).otherwise(F.array().cast(SPANS))

    def pairs(parts: Column) -> Column:
        return F.zip_with(F.slice(parts["gaps"], F.lit(1), F.size(parts["found"])), parts["found"],
                          lambda g, v: F.struct(g.alias("gap"), v.alias("value")))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    spans = bind(bind(parts, pairs), lambda found: collect_along(found, F.lit(0).cast("long"), SPANS, step))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``, by start.

    Both are put in one order. Going forward, a span must start after all
    earlier ``others`` have ended; going back, it must end before the next one
    starts.
    """
    kind = f"array<struct<start:bigint,proposed:boolean,span:{SPANS[6:-1]}>>"
    tagged = lambda some, proposed: F.transform(some, lambda s: F.struct(
        s["start"].alias("start"), F.lit(proposed).alias("proposed"), s.alias("span")))

    def checked(state, item, fits, after):
        return (F.when(item["proposed"], state).otherwise(after),
                F.when(~item["proposed"] | fits, F.array(item)).otherwise(F.array().cast(kind)))

    def forward(end, item):
        return checked(end, item, end <= item["start"], F.greatest(end, item["span"]["end"]))

    def back(start, item):
        return checked(start, item, item["span"]["end"] <= start, item["start"])

    ordered = F.sort_array(F.concat(tagged(others, False), tagged(spans, True)))
    ahead = bind(ordered, lambda items: collect_along(items, F.lit(0).cast("long"), kind, forward))
    both = bind(F.reverse(ahead), lambda items: collect_along(items, F.lit(2 ** 62), kind, back))
    kept = F.transform(F.filter(F.reverse(both), lambda i: i["proposed"]), lambda i: i["span"])
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), kept).otherwise(spans)


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def row_keys(doc_id: Column, text: Column) -> dict[str, Column]:
    """Two hashes that together name a row by its id and text, never null."""
    text = F.coalesce(text, F.lit(""))
    return {"key": F.xxhash64(doc_id, text), "id_key": F.xxhash64(F.lit(1), text, doc_id)}
