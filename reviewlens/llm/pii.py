"""Personal data found by weak supervision.

Patterns propose spans. Three labelers vote on each one: a format check, a
gazetteer of known prefixes and endings, and the words just before the span.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, without hand labels, and gives every pattern a
probability. Those probabilities train the final classifier, a naive Bayes
model over features of the span, which decides on the proposals beyond the
fixed patterns. Only the counts of vote patterns and features, whose number is
fixed by this module, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import PART, apart_from, bind, collect_along, in_parts, join_spans, match_spans, stored
from reviewlens.sources.tables import read_table

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Proposals beyond the fixed patterns: addresses written out, numbers without
#: a country code, social security numbers and bank accounts.
PROPOSALS = {
    "written_email": r"(?i)(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]{1,64}+\x20?[(\[{]at[)\]}]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[A-Za-z0-9-]{1,63}){1,4}",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
#: Words that announce personal data, and words that announce other numbers.
PERSONAL_CUES = r"(?i)\b(e-?mail|mail|contact|phone|tel|mobile|call|fax|card|visa|account|iban|ssn|social|ip|reach|write)\b"
OTHER_CUES = r"(?i)\b(version|isbn|order|invoice|page|figure|section|release|model|part|item|total|price)\b"
LABELERS = ("format", "gazetteer", "context")
EM_STEPS = 50


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total, digit):
        doubled = F.lit(2) * digit["value"]
        return total + F.when(digit["odd"], F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit["value"])

    placed = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(
        F.coalesce(d.try_cast("int"), F.lit(0)).alias("value"), (i % 2 == 1).alias("odd")))
    return F.aggregate(placed, F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base_spans(text: Column) -> Column:
    n_digits = lambda v: F.length(_digits(v))
    return F.concat(
        match_spans(text, EMAIL, "email", 0, lambda v: F.lit(True)),
        match_spans(text, IP, "ip", 1, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        match_spans(text, CARD, "card", 2, lambda v: n_digits(v).between(14, 19) & luhn(_digits(v))),
        match_spans(text, PHONE, "phone", 3, lambda v: n_digits(v).between(10, 15)))


def _votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a span: 1 personal, -1 not, 0 nothing."""
    kind, value, before = span["kind"], F.lower(span["value"]), span["before"]
    digits = _digits(value)
    yes_no = lambda c: F.when(c, 1).otherwise(-1)
    return {
        "format": (F.when(kind.isin("email", "written_email"), yes_no(value.rlike(r"[a-z]{2,}[)\]}]?$")))
                   .when(kind == "card", yes_no(digits.rlike("^[3-6]")))
                   .when(kind == "ip", yes_no(~value.rlike(r"(^|\.)0[0-9]")))
                   .when(kind == "ssn", yes_no(~value.rlike("^(000|666|9)|-00-|-0000$")))
                   .when(kind == "iban", yes_no(F.length(F.replace(value, F.lit(" "))).between(15, 34)))
                   .otherwise(yes_no(F.length(digits).between(10, 15)))),
        "gazetteer": (F.when(kind.isin("email", "written_email"), F.when(value.rlike(
                          r"[.\x20)\]}](com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$"), 1).otherwise(0))
                      .when(kind == "ip", F.when(value.rlike(r"^(0|127|255)\."), -1).otherwise(0))
                      .when(kind == "iban", yes_no(value.rlike("^(at|be|ch|de|dk|es|fi|fr|gb|ie|it|lu|nl|no|pl|pt|se)")))
                      .when(kind.isin("phone", "local_phone"), F.when(digits.rlike("^(1|3[0-9]|4[0-9]|[2-9][0-9]{9}$)"), 1).otherwise(0))
                      .otherwise(0)),
        "context": F.when(before.rlike(PERSONAL_CUES), 1).when(before.rlike(OTHER_CUES), -1).otherwise(0),
    }


def _features(span: Column) -> Column:
    """Categories of a span that the final classifier weighs."""
    value, before = span["value"], span["before"]
    return F.array(
        F.concat(F.lit("kind="), span["kind"]),
        F.concat(F.lit("digits="), F.least(F.length(_digits(value)), F.lit(20)).cast("string")),
        F.concat(F.lit("length="), F.least(F.floor(F.length(value) / 5), F.lit(8)).cast("string")),
        F.concat(F.lit("cue="), F.when(before.rlike(PERSONAL_CUES), "yes").when(before.rlike(OTHER_CUES), "other").otherwise("no")),
        F.concat(F.lit("label="), before.rlike(r"[:=]\s*$").cast("string")))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[dict[tuple[int, ...], float], list[dict]]:
    """Expectation-maximisation over (votes, count) rows: the probability that
    spans with such votes are personal data, and per labeler its vote
    probabilities given a personal (1) or other (0) span."""
    total = sum(n for _, n in patterns)
    belief = {v: 1 / (1 + math.exp(-sum(v) - 0.5)) for v, _ in patterns}
    rates: list[dict] = []
    for _ in range(EM_STEPS if total else 0):
        share = (sum(belief[v] * n for v, n in patterns) + 1) / (total + 2)
        rates = []
        for k in range(len(LABELERS)):
            rate = {}
            for truth in (0, 1):
                mass = {vote: 1.0 + (truth * vote > 0) for vote in (-1, 0, 1)}
                for v, n in patterns:
                    mass[v[k]] += n * (belief[v] if truth else 1 - belief[v])
                rate[truth] = {vote: m / sum(mass.values()) for vote, m in mass.items()}
            rates.append(rate)
        for v, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(
                math.log(rates[k][1][x] / rates[k][0][x]) for k, x in enumerate(v))
            belief[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return belief, rates


def _lookup(table: dict, key: Column) -> Column:
    """The value of a small dictionary at ``key``; null elsewhere."""
    if not table:
        return F.lit(None).cast("double")
    return F.element_at(F.create_map(*(F.lit(x) for item in table.items() for x in item)), key)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows as ``row`` with their ``doc_id``, ``base`` (spans of the
    fixed patterns) and ``spans`` (those and the proposals that the classifier
    accepts).

    Null texts count as empty; repeated rows are kept; a table without any
    span trains nothing and adds nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    proposed = F.concat(*(match_spans(text, pattern, kind, len(KINDS) + i, lambda v: F.lit(True))
                          for i, (kind, pattern) in enumerate(PROPOSALS.items())))
    found = (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), _base_spans(text).alias("base"),
                         proposed.alias("proposed"))
             .withColumn("proposed", apart_from(F.col("proposed"), F.col("base"))))
    spans = stored(found.select(F.explode(F.concat("base", "proposed")).alias("span")), "personal-data")

    voted = spans.select(*(c.alias(name) for name, c in _votes(F.col("span")).items()), _features(F.col("span")).alias("features"))
    counts = voted.groupBy(*LABELERS).count().collect()
    belief, _ = estimate_reliability([(tuple(r[:-1]), r["count"]) for r in counts])
    votes = F.concat_ws(",", *(F.col(name).cast("string") for name in LABELERS))
    beliefs = {",".join(map(str, v)): p for v, p in belief.items()}
    seen = (voted.select(_lookup(beliefs, votes).alias("p"), F.explode(F.concat("features", F.array(F.lit("")))).alias("feature"))
            .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    total = next(((r["yes"], r["no"]) for r in seen if not r["feature"]), (0.0, 0.0))
    weights = {r["feature"]: math.log((r["yes"] + 1) / (total[0] + 2)) - math.log((r["no"] + 1) / (total[1] + 2)) for r in seen}
    prior = math.log((total[0] + 1) / (total[1] + 1))

    def accepted(span: Column) -> Column:
        return F.aggregate(_features(span), F.lit(prior), lambda s, f: s + F.coalesce(_lookup(weights, f), F.lit(0.0))) > 0

    return found.withColumn("spans", F.concat("base", F.filter("proposed", accepted))).drop("proposed")


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping
    spans the first counts, and the others' text goes with it if they start
    inside it."""
    def apart(at, span):
        cut = F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(cut)).otherwise(F.array(
            F.struct(at.alias("start"), F.greatest(at, span["end"]).alias("end"), F.lit("").alias("kind"))))

    def between(whole, start, end):
        return F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def masked(cuts: Column) -> Column:
        # A part's stretch of text is taken out first, as every look-up counts characters from the start.
        def part(some, i):
            begin = F.when(i > 0, F.get(cuts, i * PART - 1)["end"]).otherwise(F.lit(0).cast("long"))
            stretch = F.struct(begin.alias("begin"), between(text, begin, F.element_at(some, -1)["end"]).alias("text"))
            return bind(stretch, lambda s: F.array_join(F.transform(some, lambda cut, j: F.concat(
                between(s["text"], F.when(j > 0, F.get(some, j - 1)["end"]).otherwise(s["begin"]) - s["begin"], cut["start"] - s["begin"]),
                F.when(cut["kind"] == "", "").otherwise(F.concat(F.lit("["), F.upper(cut["kind"]), F.lit("]"))))), ""))

        rest = between(text, F.element_at(cuts, -1)["end"], F.length(text))
        return F.concat(F.array_join(F.transform(in_parts(cuts), part), ""), rest)

    cuts = bind(F.sort_array(spans), lambda items: collect_along(
        items, F.lit(0).cast("long"), "array<struct<start:bigint,end:bigint,kind:string>>", apart))
    return F.when(F.size(spans) > 0, bind(cuts, masked)).otherwise(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, with all its places."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
                        join_spans(F.col("spans")).alias("spans"))
