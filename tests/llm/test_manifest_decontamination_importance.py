"""Manifests, benchmark passages and importance draws against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, importance, manifest
from tests.llm.test_operators import ROWS, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = [(1, prose(40, 2)), (2, prose(15, 3).upper()), (3, "Tiny ITEM"), (4, ""), (5, None), (2, prose(30, 77)), (None, prose(12, 1)),
         (6, "ünïcode Ölung " * 8), (7, "zz zz zz zz zz zz zz zz zz zz zz zz")]


def documents():
    rows = [(i, t, s, "en", None if t is None else len(t)) for i, t, s in ROWS]
    rows += [(100 + i, prose(30 + i, 200 + i).capitalize(), "hot", None, i) for i in range(40)]
    rows += [(200, "a tiny item, in a text", "b", "en", 1), (201, "x " + "zz " * 30 + "y", "b", "en", 1),
             (202, "Ünïcode ölung " * 12, "b", "de", 1), (203, prose(100, 2) + " tail. " + prose(60, 9), "b", "en", 1)]
    return rows


SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents(), SCHEMA).withColumn("row", F.lit("clash")).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(doc_id, source, lang, n_chars, text) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of nodes, and each node's (left, right) siblings per level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(level[run:i]), "".join(level[i + 1:run + 16])))
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
        at = [i // 16 for i in at]
    return level[0], paths


def test_proofs_match_a_tree_built_in_plain_python(spark, tables):
    sources = collections.defaultdict(list)
    for i, text, source, lang, n in documents():
        sources[source].append((i is not None, i or 0, record(i, source, lang, n, text), i, lang, n, text))
    names = sorted(sources, key=lambda s: (s is not None, s or ""))
    within = {s: tree([leaf[2] for leaf in sorted(sources[s], key=lambda v: v[:3])]) for s in names}
    root, above = tree([within[s][0] for s in names])
    expected = []
    for source, top in zip(names, above):
        subroot, paths = within[source]
        for (_, _, leaf, i, lang, n, text), path in zip(sorted(sources[source], key=lambda v: v[:3]), paths):
            path = path + top
            node = leaf
            if zlib.crc32(str("" if i is None else i).encode()) % 5 == 0:
                node = record(i, source, lang, n, text and text.translate(LOWER))
            for left, right in path:
                node = sha(left + node + right)
            expected.append((i, leaf, subroot, root, sha("".join(a + b for a, b in path)), node, node == root))
    got = [tuple(r) for r in manifest.document_proofs(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r[-1] for r in got} == {True, False}


def test_proofs_of_no_and_of_one_document(spark, empty):
    assert manifest.document_proofs(spark, empty).count() == 0
    leaf = spark.createDataFrame([("a", 1, "00")], "source string, doc_id long, digest string")
    built = manifest.build_manifest(leaf)
    assert built.root == "00"
    assert [tuple(r["path"]) for r in manifest.leaf_proofs(built).collect()] == [()]


def expected_hits(text: str | None) -> tuple[int, set[int], set[str]]:
    words, hit, items = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in ITEMS:
        item_words = WORD.findall((passage or "").translate(LOWER))
        n = min(10, len(item_words))
        shingles = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in shingles:
                hit.update(range(i, i + n))
                items.update([] if item is None else [str(item)])
    return len(words), hit, items


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 2000])
def test_benchmark_passages_match_brute_force(spark, tables, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(decontamination.find_contamination, "__defaults__", (10, broadcast_bytes))
    expected = []
    for i, text, *_ in documents():
        n, hit, items = expected_hits(text)
        expected.append((i, n, len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    got = [tuple(r) for r in decontamination.document_contamination(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[-1] for r in got) >= 6


def test_decontaminated_texts_share_nothing_with_the_benchmark(spark, tables):
    docs, items = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    kept = decontamination.decontaminate(docs, items)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert 201 not in rows and rows[200] == "a, in a text"
    assert rows[203] == (prose(100, 2) + " tail. " + prose(60, 9))[len(prose(40, 2).rstrip(".")):]
    assert all(not expected_hits(t)[1] for t in rows.values())
    clean = {i: t for i, t, *_ in documents() if not expected_hits(t)[1]}
    assert clean.items() <= rows.items()


def test_no_documents_or_no_benchmark(spark, tables, empty):
    assert decontamination.document_contamination(spark, empty).count() == 0
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    none = spark.read.parquet(f"{empty}/benchmark.parquet")
    assert decontamination.find_contamination(docs, none).count() == 0
    assert importance.document_importance(spark, empty).count() == 0


def test_importance_draw_matches_plain_python(spark, tables):
    def buckets(text):
        return [zlib.crc32(w.encode()) % 10000 for w in WORD.findall((text or "").translate(LOWER))]

    source, target = collections.Counter(), collections.Counter()
    for row in documents():
        source.update(buckets(row[1]))
    for _, text in ITEMS:
        target.update(buckets(text))
    s_all, t_all = source.total() + 10000.0, target.total() + 10000.0
    expected = []
    for i, text, *_ in documents():
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        h = int(sha(f"2024:{'' if i is None else i}")[:8], 16)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    ranked = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = ranked[:10 * len(ranked) // 100]
    got = importance.document_importance(spark, tables).collect()
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted(expected, key=str)
    assert [tuple(r)[:4] for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert len(drawn) >= 4


def test_longer_runs_hash_like_their_joined_words():
    n, found = importance.features("Ab, c-dÉ 7".encode(), 3)
    words = ["ab", "c", "dÉ", "7"]
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    assert (n, found) == (4, [zlib.crc32(r.encode()) for r in runs])
