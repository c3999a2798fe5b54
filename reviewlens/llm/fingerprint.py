"""Document fingerprints that add up over paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo a power of
two. The sum does not depend on the order of paragraphs, and inserting or
deleting one adds or subtracts its vector. The first lanes hash the whole
paragraph and tell texts apart; the others count sign bits over its three-word
windows, so the angle between two fingerprints estimates how much text they
share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import bind, row_keys, stored
from reviewlens.operators.ranking import global_positions
from reviewlens.sources.tables import read_table

IDENTITY_HASHES = 4   # two lanes modulo 2^32 each
WINDOW_HASHES = 2     # 60 sign counters each
_COUNTER_BITS = 20    # three counters share one long
_FIELD = (1 << _COUNTER_BITS) - 1
_MASK = 1 | 1 << _COUNTER_BITS | 1 << 2 * _COUNTER_BITS
_LOW = (1 << 32) - 1
#: Words are first counted in blocks of so many lines by so many words of a line:
#: at most 2^19 words, which every counter can hold.
_BLOCK_LINES, _BLOCK_WORDS = 1 << 8, 1 << 11
_COUNTERS_AT = 2 * IDENTITY_HASHES
_WORDS_AT = _COUNTERS_AT + WINDOW_HASHES * _COUNTER_BITS


def fingerprint_rows(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of each row's text: ``keys`` and ``fingerprint``, an
    array of sums (see ``as_text`` and ``likeness``). Texts of 2^20 words or
    more have the upper digits of their sign counters at the end of it.

    ``keys`` must tell rows apart. Null counts as the empty text, which has
    one empty paragraph.
    """
    lines = texts.select(*keys, F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("_row", "_line"))
    words = lines.select("*", F.array_remove(F.split("_line", r"[\x20\x09-\x0D]+"), "").alias("_words"))
    windows = words.select(*keys, "_row", "_line", "_words", F.posexplode_outer("_words").alias("_at", "_word")).select(
        *keys, F.floor(F.col("_row") / _BLOCK_LINES).alias("_block"),
        F.floor(F.coalesce("_at", F.lit(0)) / _BLOCK_WORDS).alias("_part"),
        F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_line")).alias("_line"), "_word",
        *(F.when(F.col("_word").isNotNull(), F.xxhash64(
            F.lit(i), "_word", F.get("_words", F.col("_at") + 1), F.get("_words", F.col("_at") + 2))).alias(f"_h{i}")
          for i in range(WINDOW_HASHES)))
    sums = {"_n": F.count("_word")}
    for i in range(IDENTITY_HASHES):
        whole = F.when(F.col("_line").isNotNull(), F.xxhash64(F.lit(i), "_line"))
        sums[f"_low{i}"] = F.sum(whole.bitwiseAND(F.lit(_LOW)))
        sums[f"_high{i}"] = F.sum(F.shiftrightunsigned(whole, 32))
    counters = [f"_c{i}_{b}" for i in range(WINDOW_HASHES) for b in range(_COUNTER_BITS)]
    for i in range(WINDOW_HASHES):
        for b in range(_COUNTER_BITS):
            sums[f"_c{i}_{b}"] = F.sum(F.shiftrightunsigned(f"_h{i}", b).bitwiseAND(F.lit(_MASK)))
    blocks = windows.groupBy(*keys, "_block", "_part").agg(*(c.alias(name) for name, c in sums.items()))

    # Over all blocks, each of the three counters in a long is summed by itself.
    field = lambda c, k: F.shiftrightunsigned(c, _COUNTER_BITS * k).bitwiseAND(F.lit(_FIELD))
    summed = blocks.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums if name not in counters),
        *(F.coalesce(F.sum(field(c, k)), F.lit(0)).alias(f"{c}_{k}") for c in counters for k in range(3)))

    def packed(digits: int) -> list[Column]:
        """The lowest (0) or next (1) 20 bits of all counters, three to a long."""
        part = lambda c, k: F.shiftleft(field(f"{c}_{k}", digits), _COUNTER_BITS * k)
        return [part(c, 0).bitwiseOR(part(c, 1)).bitwiseOR(part(c, 2)) for c in counters]

    identity = [F.col(f"_{part}{i}").bitwiseAND(F.lit(_LOW)) for i in range(IDENTITY_HASHES) for part in ("low", "high")]
    upper = F.when(F.col("_n") > _FIELD, F.array(*packed(1))).otherwise(F.array().cast("array<bigint>"))
    return summed.select(*keys, F.concat(F.array(*identity, *packed(0), "_n"), upper).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, equal just when the fingerprints are."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two fingerprints' sign counters, from 0 (nothing shared) to 1."""
    def signs(sums: Column) -> Column:
        digits = lambda c, k: F.shiftrightunsigned(c, _COUNTER_BITS * k).bitwiseAND(F.lit(_FIELD))
        size = F.get(sums, F.lit(_WORDS_AT))
        vector = lambda count: F.flatten(F.transform(
            F.slice(sums, _COUNTERS_AT + 1, _WORDS_AT - _COUNTERS_AT),
            lambda c, i: F.array(*((2 * count(c, i, k) - size).cast("double") for k in range(3)))))
        upper = lambda i, k: F.shiftleft(digits(F.get(sums, i + _WORDS_AT + 1), k), _COUNTER_BITS)
        return F.when(size > _FIELD, vector(lambda c, i, k: digits(c, k) + upper(i, k))).otherwise(
            vector(lambda c, i, k: digits(c, k)))

    def cosine(pair: Column) -> Column:
        dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
        aa, bb = dot(pair["a"], pair["a"]), dot(pair["b"], pair["b"])
        return F.when((aa == 0) & (bb == 0), 1.0).when((aa == 0) | (bb == 0), 0.0).otherwise(
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(pair["a"], pair["b"]) / F.sqrt(aa * bb))))

    return bind(F.struct(signs(a).alias("a"), signs(b).alias("b")), cosine)


def edit_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text beside an edited copy whose second half comes from the start
    of the next document (by descending id; the last is followed by the first).

    Returns ``key`` and ``id_key`` (hashes that name the row), ``place``,
    ``next_place``, ``doc_id``, ``n_chars``, ``text`` and ``edited``, one row
    per input row. Documents with equal ids follow each
    other in an order fixed by their texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumns(
        row_keys(F.col("doc_id"), F.col("text")))
    # Exact repeats of a row share one text, so joining on the key stays one to one.
    texts = rows.groupBy("key", "id_key").agg(F.first("text").alias("text"))
    placed = stored(global_positions(
        rows.select("doc_id", "key", "id_key", F.length("text").cast("long").alias("n_chars")),
        [F.col("doc_id").desc_nulls_last(), F.col("key")], name="place"), "places")
    total = placed.count()
    after = placed.select(F.col("place").alias("next_place"), F.col("key").alias("next_key"),
                          F.col("id_key").alias("next_id_key"))
    paired = placed.withColumn("next_place", (F.col("place") + 1) % F.lit(max(total, 1))).join(after, "next_place")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    starts = (paired.join(texts.withColumnsRenamed({"key": "next_key", "id_key": "next_id_key"}),
                          ["next_key", "next_id_key"])
              .select("key", "id_key", "place", "next_place", "doc_id", "n_chars",
                      F.substring("text", F.lit(1), half).alias("insert")))
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half)
    return starts.join(texts, ["key", "id_key"]).select(
        "key", "id_key", "place", "next_place", "doc_id", "n_chars", "text", F.concat(kept, "insert").alias("edited"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with how alike
    the document is to that copy and to the next document."""
    edited = edit_with_next(read_table(spark, tables_dir, "documents"))
    # All grouping includes the keys that the texts were last joined on, so
    # neither the words nor their sums are shuffled.
    row = ["key", "id_key", "place", "next_place", "doc_id", "n_chars"]
    versions = edited.select(*row, F.posexplode(F.array("text", "edited")).alias("version", "text")).withColumn(
        "sha256", F.when(F.col("version") == 1, F.sha2("text", 256)))
    version = lambda i: F.max(F.when(F.col("version") == i, F.col("fingerprint")))
    prints = stored(
        fingerprint_rows(versions, [*row, "version", "sha256"]).groupBy(*row)
        .agg(version(0).alias("own"), version(1).alias("copy"), F.max("sha256").alias("edited_sha256"))
        .drop("key", "id_key"), "fingerprints")
    after = prints.select(F.col("place").alias("next_place"), F.col("own").alias("next"))
    return (prints.drop("place").join(after, "next_place")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("copy")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("copy")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))
