"""Places of matches against plain Python. All secrets, addresses and spans are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reviewlens.llm import common, pii, secrets


def random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    pieces = ["token=", "password: '", "api-key", "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef0123", "é", "𝄞", " ", "\n", "=", "x.y", "secret:abcdef"]
    return ["".join(rng.choices(pieces, k=rng.choice([0, 3, 20, 1500]))) for _ in range(count)]


def test_match_spans_equal_plain_python(spark):
    texts = random_texts(40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    cases = {"assign": (secrets.ASSIGN, 12), "hex": (secrets.HEX, 3)}
    found = docs.select("doc_id", *[common.match_spans(F.col("text"), p, kind, 0, lambda v, n=n: F.length(v) >= n).alias(kind)
                                    for kind, (p, n) in cases.items()]).collect()
    for r in found:
        for kind, (pattern, least) in cases.items():
            expected = [(m.start(), m.end(), m.group(), texts[r["doc_id"]][:m.start()]) for m in
                        re.finditer(pattern.replace(r"\x20", " "), texts[r["doc_id"]]) if len(m.group()) >= least]
            assert [(s["start"], s["end"], s["value"]) for s in r[kind]] == [e[:3] for e in expected]
            assert all(before.endswith(s["before"]) for s, (*_, before) in zip(r[kind], expected))


def test_spans_apart_and_masks_equal_plain_python(spark):
    rng = random.Random(7)

    def some(n, kind):
        starts = [rng.randrange(8 * n + 10) for _ in range(n)]
        return [(s, rank, s + rng.randint(1, 9), kind, "", "") for s in starts for rank in [rng.randrange(3)]]

    rows = [(i, "".join(rng.choices("abcdé𝄞", k=10 * n + 40)), some(n, "new"), some(m, "old"))
            for i, (n, m) in enumerate([(0, 0), (0, 5), (5, 0), (3, 3), (30, 10), (700, 300), (300, 900)] * 3)]
    docs = spark.createDataFrame(rows, f"doc_id int, text string, spans {common.SPANS}, others {common.SPANS}").repartition(4)
    got = docs.select("doc_id", common.apart_from(F.col("spans"), F.col("others")).alias("apart"),
                      pii.mask_spans(F.col("text"), F.col("spans")).alias("masked")).collect()
    for r in got:
        _, text, spans, others = rows[r["doc_id"]]
        expected = [s for s in spans if not any(o[0] < s[2] and s[0] < o[2] for o in others)]
        assert sorted(map(tuple, r["apart"])) == sorted(expected)
        at, masked = 0, []
        for start, _, end, kind, *_ in sorted(spans):
            if start >= at:
                masked += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        assert r["masked"] == "".join(masked) + text[at:]


def test_a_text_with_very_many_matches(spark):
    line = "mail someone@example.org from 10.0.0.1 with password=hunter22 \n"
    docs = spark.createDataFrame([(1, "s", line * 8_000)], "doc_id long, source string, text string")
    found = pii.find_personal_data(docs).select(F.size("base"), F.length(pii.mask_spans(F.col("row.text"), F.col("spans")))).first()
    assert tuple(found) == (16_000, 8_000 * len("mail [EMAIL] from [IP] with password=hunter22 \n"))
    assert secrets.find_secrets(docs).select(F.size("base")).first()[0] == 8_000
