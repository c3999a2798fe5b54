"""The corpus operators on small rows built here, against plain Python.

All texts, addresses and credentials are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (common, fingerprint, mixing, packing, pii, quality, secrets, sentence_dedup,
                            subword_lm, toxicity)

SCHEMA = "doc_id long, text string, source string, row string, key int"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) + ("." if i % 8 == 7 else "") for i in range(n))


BASE = prose(120, 1)
ROWS = [(1, BASE, "a"), (2, BASE, "a"), (2, BASE, "a"), (3, BASE.replace(BASE.split()[60], "zz", 1), None),
        (4, prose(100, 2), "b"), (5, None, "b"), (6, "", None), (7, " \n\t ", "a"), (None, "one two", "b"),
        (8, "x" * 50_000, "a"), (9, prose(20_000, 3), "c"), (10, BASE.upper(), "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", 1) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets_and_copies(docs, nothing):
    got = mixing.mix_sources(docs, block_words=100, shard_words=2000).collect()
    assert len(got) == len(ROWS)
    by = collections.defaultdict(list)
    for r in got:
        assert r["taken"] == sum(r["copies"]) <= 3 * r["size"] and len(r["copies"]) == len(r["shards"])
        by[r["row"]["source"]].append(r)
    for rows in by.values():
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 1
    again = mixing.mix_sources(docs, block_words=100, shard_words=2000).collect()
    key = lambda r: (str(r["doc_id"]), r["taken"], r["shards"])
    assert sorted(map(key, got)) == sorted(map(key, again))
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.mixed_documents(mixing.mix_sources(docs)).columns == docs.columns


def test_excess_is_shared_again_by_weight():
    quotas = mixing.share_words([("b", 1000, 1), ("a", 10, 1), (None, 10, 1)], lambda place: place + 1)
    assert [(q.source, q.target) for q in quotas] == [("a", 30.0), ("b", 960.0), (None, 30.0)]


def test_splitting_tree_deals_every_block_once():
    tree = mixing.SplittingTree([70, 30, 0], 8, seed=1)
    shards = [tree.shard_of(mixing.np.full(n, i), mixing.np.arange(n)) for i, n in enumerate((70, 30))]
    assert sorted(collections.Counter(mixing.np.concatenate(shards).tolist()).values()) == [12] * 4 + [13] * 4


def test_packed_pieces_give_back_every_document(docs, nothing):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), capacity=64).collect()
    expected = collections.Counter(tuple(reference.encode(t or "", add_special_tokens=False).ids + [0]) for _, t, _ in ROWS)
    sequences, texts = collections.defaultdict(list), collections.defaultdict(dict)
    for r in packed:
        sequences[r["sequence_id"]].append(r)
        texts[r["doc_id"], r["doc_tokens"]].setdefault(r["start"], r["ids"])
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end == pieces[0]["sequence_length"] and end & (end - 1) == 0 and end <= 64
    whole = {tuple(memoryview(b"".join(p[s] for s in sorted(p))).cast("I").tolist()) for p in texts.values()}
    assert whole == set(expected)
    assert sum(r["length"] for r in packed) == sum(len(ids) * n for ids, n in expected.items())
    assert packing.pack_documents(nothing, tokenizer("byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("text", ["  a b", "a  b", " a\n b", "a \n b", "a\t\n b", "x  ", "a　 b", "it's  so", ""])
def test_cut_tokenization_equals_whole(text):
    encoder = packing.TokenBytes(tokenizer("byte_bpe_50k.tiktoken"))
    assert encoder.encode(text) == encoder.whole(text)


def test_quality_counts(docs, nothing):
    def plain(text):
        w, t = words(text), text or ""
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if windows[g] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), len(covered)
    got = quality.judge_quality(docs).collect()
    assert sorted((r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in got) == sorted(plain(t) for _, t, _ in ROWS)
    assert all(r["base_failed"] and not r["kept"] for r in got if r["n_words"] < 50)
    assert quality.judge_quality(nothing).count() == 0


def test_repeated_passages_go_but_first_stay(spark, nothing):
    passage = prose(64, 20)
    docs = spark.createDataFrame([(1, prose(40, 21) + " " + passage), (2, prose(40, 22) + " " + passage + " " + prose(40, 23)),
                                  (3, prose(40, 24)), (4, None), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in sentence_dedup.drop_repeated_passages(docs).collect()}
    assert passage in got[1] and passage[:60] not in got[2]
    assert words(got[2]) == words(prose(40, 22)) + words(prose(40, 23))
    assert got[3] == prose(40, 24) and got[4] is None and got[5] == ""
    assert sentence_dedup.drop_repeated_passages(nothing).count() == 0


def test_fingerprints_add_up_over_paragraphs(spark, docs):
    texts = spark.createDataFrame([(1, "a b c\nd e f"), (2, "d e f\na b c"), (3, "a b c\nd e g"), (4, None), (5, "")],
                                  "id int, text string")
    got = {r["id"]: r["fingerprint"] for r in fingerprint.fingerprint_rows(texts, ["id"]).collect()}
    assert got[1] == got[2] != got[3] and got[4] == got[5]
    edited = fingerprint.edit_with_next(docs).collect()
    order = sorted(edited, key=lambda r: r["place"])
    assert len(order) == len(ROWS)
    for r, after in zip(order, order[1:] + order[:1]):
        half = len(r["text"]) // 2
        assert r["edited"] == r["text"][:len(r["text"]) - half] + after["text"][:half]


def test_very_long_texts_keep_their_likeness(spark):
    # One word or line over and over, so that some counters grow with every word.
    texts = spark.sql("""select 1 as id, repeat('one ', 1100000) as text union all select 2, repeat('two\\n', 1100000)
                         union all select 3, repeat('one ', 1000) union all select 4, repeat('two\\n', 1000)""")
    got = {r["id"]: r["fingerprint"] for r in fingerprint.fingerprint_rows(texts, ["id"]).collect()}
    pairs = spark.createDataFrame([(got[a], got[b]) for a, b in ((1, 3), (2, 4), (1, 2), (3, 4))],
                                  "a array<bigint>, b array<bigint>").coalesce(1)
    same_one, same_two, long, short = (r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect())
    assert same_one > 0.999 and same_two > 0.999 and abs(long - short) < 0.01


def test_secret_places_and_ownership(spark, nothing):
    live, copied = "Zk3" + "q8W2nB5xR7tY1mK9" * 2, "Qp7" + "v4L6sD8fG2hJ3kN5" * 2
    rows = [(1, f"token = {live[:20]} end", "a"), (2, f"\U0001F600 key {live}", "a"), (3, f"see {copied}", "a"),
            (4, f"see {copied}", "b"), *((i, f"see {copied} {i}", "a") for i in range(10, 20)), (5, "PASSWD: 'short'", "a"), (6, "AKIA" + "B" * 16, None), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["s"] for r in secrets.find_secrets(docs).select("doc_id", common.join_spans(F.col("spans")).alias("s")).collect()}
    assert got == {1: "assign:0:28", 2: f"opaque:6:{6 + len(live)}", 3: "", 4: "", 5: "", 6: "access:0:20", 7: "",
                   **dict.fromkeys(range(10, 20), "")}
    assert secrets.find_secrets(nothing).count() == 0


def test_only_widely_copied_values_are_examples(spark):
    # Invented credentials, one for each way of spreading.
    moved, pasted, spread = ("Zk3" + c + "q8W2nB5xR7tY1mK9" * 2 for c in "abc")
    rows = ([(f"see {moved}", s) for s in "abcdefgh"] + [(f"see {moved} again", "b")]   # one document in many sources, once edited
            + [(f"see {pasted} {i}", "a") for i in range(12)]                       # many documents of one source
            + [(f"see {spread} {s}", s) for s in "abcde"])                          # few documents, each of another source
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    got = sorted((r["doc_id"], r["n_live"], r["n_copied"], len(r["spans"])) for r in secrets.find_secrets(docs).collect())
    assert got == [(i, 1, 0, 1) if i < 9 else (i, 0, 1, 0) for i in range(len(rows))]


def test_personal_data_places_and_masks(spark, nothing):
    texts = ["mail a.b@c.example now", "10.0.0.1 and 999.1.1.1", "card 4111 1111 1111 1111", "call +1 (212) 555-0100",
             "9" * 30_000, "a." * 20_000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs)
    got = {r["doc_id"]: (r["s"], r["m"]) for r in found.select(
        "doc_id", common.join_spans(F.col("base")).alias("s"), pii.mask_spans(F.col("row.text"), F.col("spans")).alias("m")).collect()}
    assert [got[i][0] for i in range(8)] == ["email:5:18", "ip:0:8", "card:5:24", "phone:5:22", "", "", "", ""]
    assert got[0][1] == "mail [EMAIL] now" and got[4][1] == texts[4] and got[6][1] is None
    assert pii.find_personal_data(nothing).count() == 0


def test_reliable_labelers_get_more_weight():
    belief, rates = pii.estimate_reliability([((1, 1, 1), 80), ((-1, -1, 0), 60), ((1, 0, -1), 5)])
    assert belief[1, 1, 1] > 0.9 > 0.1 > belief[-1, -1, 0]
    assert rates[0][1][1] > rates[0][0][1]
    assert pii.estimate_reliability([])[0] == {}


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    p = [0.2, 0.2, 0.1, 0.2, 0.2, 0.1]
    table = subword_lm.PieceTable(pieces, subword_lm.np.log(p))
    assert math.isclose(table.log_words([b"ab"])[0], math.log(0.2 * 0.2 * 0.1 + 0.2 * 0.1 + 0.2 * 0.2 + 0.1))
    uses = table.expected_uses([b"ab"])
    assert math.isclose(sum(u * len(x) for u, x in zip(uses, pieces)), 3)


def test_likelihood_counts_and_unseen_words(docs, nothing):
    got = subword_lm.score_texts(docs, F.col("doc_id") != 4, tokenizer("piece_bpe_32k.model")).collect()
    train = collections.Counter(w for i, t, _ in ROWS if i not in (4, None) for w in [*words((t or "").lower()), None])
    total, types = sum(train.values()), len(train)
    base = lambda t: sum(math.log10((train[w] + 0.5) / (total + 0.5 * (types + 1))) for w in [*words((t or "").lower()), None])
    assert sorted(round(r["base_score"], 6) for r in got) == pytest.approx(sorted(base(t) for _, t, _ in ROWS), abs=1e-4)
    assert all(r["train_tokens"] == total and math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert subword_lm.score_texts(nothing, F.lit(True), tokenizer("piece_bpe_32k.model")).count() == 0


def test_frequent_words_are_scored_by_their_pieces(spark):
    docs = spark.createDataFrame([(1, "qzxjvkwqpz " * 500), (2, "qzxjvkwqpz")], "doc_id long, text string")
    got = subword_lm.score_texts(docs, F.col("doc_id") == 1, tokenizer("piece_bpe_32k.model")).where("doc_id = 2").first()
    assert got["n_known"] == 2 and got["score"] < got["base_score"] - 2


def test_toxicity_on_held_out_and_disguised_texts(spark, nothing):
    texts = [prose(60, 100 + i) + (" you grumbok fool" if i % 4 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, toxicity.training_labels(labels))
    hidden = spark.createDataFrame([(prose(60, 999) + end,) for end in ("", " gr0mbok gr*mb0k grumb0k", " g r u m b o k", " GRUMBOK!")] +
                                   [("",), (None,)], "text string")
    scores = [r["score"] for r in toxicity.score_toxicity(hidden.coalesce(1), model).collect()]
    assert [s >= 0.5 for s in scores] == [False, True, True, True, False, False]
    held = toxicity.score_toxicity(docs, model).join(labels.withColumnRenamed("doc_id", "id"), F.col("row.doc_id") == F.col("id"))
    assert held.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() <= 4
    assert toxicity.score_toxicity(nothing, toxicity.learn_toxicity(nothing, labels)).count() == 0


def test_long_tokens_are_read_to_their_end(spark):
    # Invented texts: "grumbok" and "zonk" stand for insults.
    texts = [prose(60, 400 + i) + (" you grumbok zonk" if i % 4 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    filler = prose(30, 998).replace(".", "").split()
    tokens = [sign.join([*filler, *end]) for end in ([], ["grumbok"], ["gr*mb0k"], ["zonk"]) for sign in "/._"]
    tokens += [" ".join("".join(filler) + "1" + end) for end in ("", "grumb0k")]
    hidden = spark.createDataFrame([(t,) for t in tokens], "text string").coalesce(1)
    scores = [r["score"] for r in toxicity.score_toxicity(hidden, model).collect()]
    assert [s >= 0.5 for s in scores] == [False] * 3 + [True] * 9 + [False, True]


def test_edited_copy_hash_is_of_utf8(docs):
    row = fingerprint.edit_with_next(docs).select("edited", F.sha2("edited", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256(row["edited"].encode()).hexdigest()
