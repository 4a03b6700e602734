"""Packing, Merkle manifests and spelling variants on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm import merkle, packing, spelling

SCHEMA = "doc_id long, text string, lang string, ids string, place int, word string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "és"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


# Made up for the tests: odd texts, repeated rows and extra columns named like results.
TEXTS = [
    None, "", " \n\t", "one", "it's we'll 'tis\r\n\n  x  ", "é😀 ß12ab ''s  Ünder—score,≠", "a" * 9000, "<|endoftext|> ΣΑΣ",
    prose(1, 3000), prose(2, 900), *[prose(k, k % 37) for k in range(3, 90)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "", "é"][i % 4 if i < 60 else 0], "x", None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], rows[10]], SCHEMA).repartition(3).cache()


def test_packed_pieces_hold_every_token_once_and_leave_no_padding(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == set(range(len(TEXTS)))
    for doc_id, found in documents.items():
        want = [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        copies = 2 if doc_id in (9, 10) else 1
        assert Counter(x for p in found for x in range(p.start, p.start + p.length)) == {x: copies for x in range(len(want))}
        for p in found:
            assert np.frombuffer(p.ids, "<u4").tolist() == want[p.start : p.start + p.length] and p.doc_tokens == len(want)
    for found in sequences.values():
        end = 0
        for p in sorted(found, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.CAPACITY and end & (end - 1) == 0


def test_full_sequences_cost_about_the_same():
    lengths = np.random.default_rng(5).integers(1, 700, 3000)
    costs, tokens = Counter(), Counter()
    for document, _, length, sequence, _ in packing.pack(lengths):
        costs[sequence] += packing.cost(length)
        tokens[sequence] += length
    full = [costs[s] for s, n in tokens.items() if n == packing.CAPACITY]
    assert sum(tokens.values()) == lengths.sum() and max(full) < 1.05 * min(full)
    assert packing.pack(np.zeros(0, np.int64)) == []


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and all siblings on the way up for every leaf."""
    ways, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, members in enumerate(groups):
            run = range(at - at % 8, min(at - at % 8 + 8, len(nodes)))
            for i in members:
                ways[i] += [nodes[k] for k in run if k != at]
        groups = [sum(groups[k : k + 8], []) for k in range(0, len(groups), 8)]
        nodes = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], ways


def test_manifest_matches_a_tree_built_by_hand_and_detects_changes(spark, docs):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = merkle.row_digest([F.col("doc_id"), F.col("text")])
    rows = merkle.manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), "place"), "lang", "doc_id")
    offered = F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    rows = rows.withColumn("ok", merkle.verify(offered, F.col("steps"), F.col("root")))
    got = sorted(tuple(r) for r in rows.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("steps")), "ok").collect())

    branches = defaultdict(list)
    for r in sorted(docs.select("doc_id", "text", "lang").collect(), key=lambda r: r.doc_id):
        branches[r.lang].append((r.doc_id, sha(field(r.doc_id), field(r.text))))
    names = sorted(branches, key=lambda x: (x is not None, x or ""))
    built = [tree([digest for _, digest in branches[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in built])
    want = []
    for name, (subroot, ways), rest in zip(names, built, above):
        want += [(i, d, subroot, root, sha(*way, *rest), i % 5 != 0) for (i, d), way in zip(branches[name], ways)]
    assert [(i, d, s, r, ok) for i, d, s, r, _, ok in got] == [(i, d, s, r, ok) for i, d, s, r, _, ok in sorted(want)]
    # Copies of a row may take each other's place.
    assert sorted(x[4] for x in got) == sorted(x[4] for x in want)


def test_manifest_of_one_row_and_of_none(docs):
    leaf = merkle.row_digest([F.col("text")])
    one = docs.where("doc_id = 0").select("doc_id", "lang", leaf.alias("leaf"))
    row = merkle.manifest(one, "lang", "doc_id").first()
    assert row.root == row.subroot == row.leaf == sha("-") and row.steps == []
    assert merkle.manifest(one.where("false"), "lang", "doc_id").isEmpty()


def neighbours(word: str, words: set[str]) -> set[str]:
    letters = {c for w in words for c in w}
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    found |= {a + c + b[1:] for a, b in cut if b for c in letters}
    return (found & words) - {word}


@pytest.mark.parametrize("size", [1 << 15, 20])
def test_spelling_variants_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", size)
    monkeypatch.setattr(spelling, "LEAF_PAIRS", size)
    rng = random.Random(3)
    base = ["katermilo", "unterkalo", "müllerlos", "aaaaaaaa", "loterkami", "x" * 300]
    counts = {w: 3 ** (5 + k) for k, w in enumerate(base)}
    for _ in range(400):
        word = rng.choice(list(counts))
        at = rng.randrange(len(word))
        edited = word[:at] + rng.choice(["", "e", "é", word[at] + "a", "À"]) + word[at + 1 :]
        if len(edited) >= spelling.LEAST_LETTERS:
            counts.setdefault(edited, rng.choice([2, 2, 20, 21, 300]))
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    near = {w: neighbours(w, set(counts)) for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= spelling.FACTOR * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want and len(got) == len(want)


def test_words_are_whole_runs_of_letters(docs, spark):
    rows = spark.createDataFrame([(None,), ("",), ("ABCdefgÉ abcdefgé, short x2abcdefgÉ",)], "text string")
    words = rows.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert [tuple(r) for r in spelling.count_words(words).collect()] == [("abcdefgÉ", 2)]
    assert spelling.spelling_forms(spelling.count_words(words.where("false"))).isEmpty()
