"""Quality rules as weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at counts of a text and votes to keep it, to drop it, or not at all. Nobody
labels anything: expectation-maximisation over the vote patterns of all texts estimates how
often each rule votes which way on good and on bad texts, and every text is judged by its
posterior probability of being good. Patterns are few (three votes to the power of the number
of rules at most), so only their counts reach the driver.

A null or empty text has no words and is dropped by the base rule on short texts. Repeated rows
get equal results, an empty table an empty one. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.arrays import SPACES, flat, mix, pieces, slice_hashes, window_hashes, word_bounds
from clickledger.session import checkpoint_root
from clickledger.sources.tables import read_table

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks",
]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b"!?"))
UPPER = np.isin(np.arange(256), range(65, 91))
#: ASCII letters and the first bytes of longer characters, which mostly are letters.
LETTERS = UPPER | np.isin(np.arange(256), range(97, 123)) | (np.arange(256) >= 0xC0)
WINDOW = 5


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """COUNTS of every text in a flat batch."""

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    starts, ends, firsts = word_bounds(data, offsets)
    hashes = slice_hashes(data, starts, ends)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    repeated = np.zeros(len(starts), bool)
    if len(starts) >= WINDOW:
        windows = window_hashes(hashes, WINDOW)
        inside = np.flatnonzero(texts[: len(windows)] == texts[WINDOW - 1 :])
        # Texts are kept apart by mixing their number into the window's hash.
        keys = windows[inside] ^ mix(texts[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for k in range(WINDOW):
            repeated[inside[twice] + k] = True
    n_repeat = np.diff(np.concatenate([[0], np.cumsum(repeated)])[firsts])

    whole = data.tobytes()
    lines = [[x for x in whole[a:b].split(b"\n") if x.strip(b" \t\x0b\x0c\r")] for a, b in zip(offsets, offsets[1:])]
    n_lines = np.array([len(x) for x in lines], np.int64)
    n_dup = n_lines - np.array([len(set(x)) for x in lines], np.int64)
    return [
        np.diff(firsts),
        per_text(~SPACES[data] & ((data & 0xC0) != 0x80)),
        per_text(SYMBOLS[data]),
        n_dup,
        n_repeat,
        n_lines,
        per_text(UPPER[data]),
        per_text(LETTERS[data]),
        per_text(MARKS[data]),
    ]


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every row's whole text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts = [pa.array(x.astype(np.int64)) for x in text_counts(*flat(piece["text"]))]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *counts], names=["doc_id", *COUNTS])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """1 to keep, -1 to drop, 0 to abstain; each rule compares one share with two bounds."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    shares = {
        "symbols": (F.col("n_symbols") / words, 0.02, 0.1),
        "symbol_chars": (F.col("n_symbols") / chars, 0.01, 0.04),
        "repeats": (F.col("n_repeat_words") / words, 0.1, 0.2),
        "dup_lines": (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.2, 0.5),
        "upper": (F.col("n_upper") / F.greatest("n_letters", F.lit(1)), 0.15, 0.4),
        "non_letters": (1 - F.col("n_letters") / chars, 0.12, 0.18),
        "marks": (F.col("n_marks") / words, 0.05, 0.3),
    }
    return {k: F.when(x <= good, 1).when(x >= bad, -1).otherwise(0) for k, (x, good, bad) in shares.items()}


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Log odds of a good text before any vote, and what each rule's drop, abstention and keep add.

    Expectation-maximisation for a two-class model in which rules vote independently given
    the class. It starts from "bad if any rule votes to drop". Abstentions say nothing, and
    no rule may do worse than chance, so the classes keep their sense.
    """
    n_rules = patterns.shape[1]
    good = np.where((patterns == -1).any(1), 0.1, 0.95)
    odds, weights = 0.0, np.zeros((n_rules, 3))
    for _ in range(steps):
        mass = np.stack([counts * good, counts * (1 - good)])
        prior = (mass.sum(1) + 1) / (mass.sum() + 2)
        odds = float(np.log(prior[0] / prior[1]))
        for r in range(n_rules):
            share = np.stack([mass[:, patterns[:, r] == v].sum(1) + 0.5 for v in (-1, 1)], 1)
            share /= share.sum(1, keepdims=True)
            drop, keep = np.log(share[0] / share[1])
            weights[r] = min(drop, 0), 0, max(keep, 0)
        good = 1 / (1 + np.exp(-(odds + weights[np.arange(n_rules), patterns + 1].sum(1))))
    return odds, weights


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts of every text, base_failed, the posterior probability `quality`, and kept."""
    checkpoint_root(docs.sparkSession)
    counts = count_texts(docs).checkpoint()  # read twice: for the estimate and for the verdicts
    rules = votes()
    seen = counts.select(*[v.alias(k) for k, v in rules.items()]).groupBy(*rules).count().toPandas()
    odds, weights = estimate(seen[list(rules)].to_numpy(np.int64), seen["count"].to_numpy(np.float64))
    total = F.lit(odds)
    for (drop, abstain, keep), vote in zip(weights.tolist(), rules.values()):
        total = total + F.when(vote == 1, keep).when(vote == -1, drop).otherwise(abstain)
    quality = 1 / (1 + F.exp(-total))
    kept = ~base_failed() & (quality >= 0.5)
    return counts.select("*", base_failed().alias("base_failed"), quality.alias("quality"), kept.alias("kept"))


def document_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents: their counts, base_failed and kept, with the posterior as `quality`."""
    judged = judge_quality(read_table(spark, base_dir, "documents"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
