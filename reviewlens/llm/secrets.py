"""Secret scanning with ownership frequency.

Fixed patterns find assigned values, access keys and long hexadecimal strings.
A wider pattern proposes further random-looking strings, and every candidate
value is hashed and counted over the whole corpus by distinct repository and
owner, exact copies of a document once. Values in many repositories or with many
owners are copied examples; any other random-looking value is treated as a live
credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import apart_from, join_spans, match_spans, stored
from reviewlens.sources.tables import read_table

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex")
#: Parts of values that documentation uses in place of a real secret.
PLACEHOLDERS = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]?|xxxx|1234567|abcdef"
#: From so many repositories, or so many owners, a value is widely copied. A real
#: credential can be in a few of both, as documents are edited and passed on.
COPIED_REPOSITORIES = 10
COPIED_OWNERS = 5


def _secret(kind: Column, value: Column) -> Column:
    """The credential itself, without the name it is assigned to."""
    return F.when(kind == "assign", F.regexp_extract(value, ASSIGN, 2)).otherwise(value)


def looks_random(value: Column) -> Column:
    """Long, with letters and digits in many different characters, and no placeholder word."""
    return ((F.length(value) >= 16) & value.rlike("[0-9].*[0-9]") & value.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 10) & ~value.rlike(PLACEHOLDERS))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``base`` (spans of the fixed
    patterns), ``spans`` (those and live credentials that only the wider
    pattern found), ``n_live`` and ``n_copied`` (candidates that are live
    credentials, and that are widely copied).

    Null texts count as empty. All rows are kept, but rows of equal text count
    as one document of one repository and owner, whatever their ids and sources;
    a null owner is an owner of its own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(
        match_spans(text, ASSIGN, "assign", 0, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        match_spans(text, ACCESS, "access", 1, lambda v: F.length(v) >= 20),
        match_spans(text, HEX, "hex", 2, lambda v: F.length(v) >= 24))
    opaque = match_spans(text, OPAQUE, "opaque", 3, looks_random)
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.xxhash64(text).alias("content"),
        base.alias("base"), opaque.alias("opaque"))
        .withColumn("opaque", apart_from(F.col("opaque"), F.col("base"))), "secrets")

    candidates = found.select("row", "content", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span"))
    candidates = candidates.withColumn("secret", F.sha2(_secret(F.col("span.kind"), F.col("span.value")), 256)).withColumn(
        "random", looks_random(_secret(F.col("span.kind"), F.col("span.value"))))
    first = F.min(F.struct("owner", "repository")).alias("first")
    owned = (candidates.groupBy("secret", "content").agg(first).groupBy("secret")
             .agg(F.count_distinct("first.repository").alias("n_repositories"),
                  F.count_distinct("first.owner").alias("n_owners")))
    copied = (F.col("n_repositories") >= COPIED_REPOSITORIES) | (F.col("n_owners") >= COPIED_OWNERS)
    live = F.col("random") & ~copied
    judged = candidates.join(owned, "secret").groupBy("row").agg(
        F.collect_list(F.when(live & (F.col("span.kind") == "opaque"), F.col("span"))).alias("added"),
        F.count_if(live).alias("n_live"), F.count_if(copied).alias("n_copied"))
    return found.join(judged, "row", "left").select(
        "doc_id", "base", F.concat("base", F.coalesce("added", F.array().cast(found.schema["base"].dataType))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind, with all their places."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
                        join_spans(F.col("spans")).alias("spans"), "n_live", "n_copied")
