"""Secret scan in DataFrame operations: patterns, and Markov models of random strings.

Three patterns find assigned passwords and tokens, access key ids and long hexadecimal runs.
Further candidates are long runs of key characters. Two character Markov models, one of random
strings and one of ordinary identifiers, are trained from labelled samples; a candidate is a
secret when its log-likelihood ratio per character is high enough.

A null or empty text has no spans. Repeated rows get equal results, an empty table an empty
one. `redact_secrets` changes the text only and passes all other columns through.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources.tables import read_table

#: Kind, pattern, and the least length of its last group; kinds in order of rank. For the
#: last two a shorter run can't hold a longer match, so the length is part of the pattern.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0),
    ("hex", r"[0-9a-f]{16,}", 0),
]
#: Runs that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least log-likelihood ratio per pair of neighbouring characters, in nats.
LEAST_RATIO = 0.7

#: Documents whose words make the ordinary identifiers to train on, and random strings made.
TRAIN_DOCS = 500
TRAIN_STRINGS = 4000

SPAN = "array<struct<start:long,rank:int,end:long,kind:string>>"
_BLOCK = 256
#: Characters of the parts that a text is cut into before pieces are taken from it.
PART = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once per row and hand it to `body`, which may use it inside other lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _most(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0).cast("long"))


def _before(values: Column, total: Callable[[Column], Column]) -> Column:
    """For each place of an array the total of all earlier places, by blocks, so that long arrays stay cheap."""

    def totals(values: Column, blocks: Column) -> Column:
        def before(i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            parts = F.slice(blocks, F.lit(1), block), F.slice(values, block * _BLOCK + 1, i % _BLOCK)
            return total(F.array(*map(total, parts)))

        return F.transform(values, lambda _, i: before(i))

    def blocks_of(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int"))
        return F.transform(numbers, lambda b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))

    return _let(values, lambda values: _let(blocks_of(values), lambda blocks: totals(values, blocks)))


def _spans(text: Column, kind: str, rank: int, pattern: str, least: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost, non-overlapping matches of a pattern as spans of code points, end exclusive.

    `wanted` can decide by a match's text which ones stay.

    Splitting by the pattern gives the text between the matches; the lengths of both parts,
    summed up, give every match's position.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    measured = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(2 if least else 1))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x).cast("long"))
    parts = F.transform(F.arrays_zip(found.alias("a"), measured.alias("b")), lambda x: F.struct(
        F.char_length(x["a"]).cast("long").alias("size"),
        F.when(F.lit(True) if wanted is None else wanted(x["a"]), F.char_length(x["b"])).otherwise(-1).alias("measured"),
    ))

    def placed(matches: Column, before: Column) -> Column:
        steps = F.zip_with(before, matches, lambda gap, m: gap + m["size"])
        return F.zip_with(
            F.zip_with(_before(steps, _sum), before, lambda x, gap: x + gap),
            matches,
            lambda start, m: F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + m["size"]).alias("end"),
                F.lit(kind).alias("kind"), m["measured"].alias("measured"),
            ),
        )

    spans = _let(parts, lambda m: _let(F.slice(gaps, F.lit(1), F.size(m)), lambda before: placed(m, before)))
    kept = F.filter(spans, lambda s: s["measured"] >= least)
    kept = F.transform(kept, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    return F.when(text.rlike(pattern), kept.cast(SPAN)).otherwise(F.array().cast(SPAN))


def _choices(docs: DataFrame, count: int) -> DataFrame:
    """The texts of `count` documents, chosen by a hash of their id."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(count).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def labelled_samples(docs: DataFrame, count: int = TRAIN_STRINGS, n_docs: int = TRAIN_DOCS) -> DataFrame:
    """Training strings: `sample` and `secret`, which is 1 for random strings and 0 for identifiers.

    Random strings are digests in base 64, in capitals and in hexadecimal. Identifiers are
    neighbouring words of a bounded sample of documents, joined the ways that names are.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.base64(F.unhex(digest))
    random = F.when(F.col("id") % 4 == 0, digest).when(F.col("id") % 4 == 1, F.upper(plain)).otherwise(plain)
    secrets = docs.sparkSession.range(count).select(random.alias("sample"), F.lit(1).alias("secret"))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))

    def name(word: Column, i: Column, all_words: Column) -> Column:
        after = F.get(all_words, i + 1)
        joined = [
            word, F.concat_ws("_", word, after), F.concat_ws("-", word, after), F.concat_ws("/", word, after),
            F.concat(F.initcap(word), F.initcap(F.coalesce(after, word))), F.upper(F.concat_ws("_", word, after)),
            F.concat(word, F.lit("_v"), (i % 30).cast("string")), F.concat_ws("_", word, (i % 28 + 2000).cast("string")),
        ]
        return F.element_at(F.array(*joined), (i % len(joined) + 1).cast("int"))

    names = F.explode(_let(words, lambda w: F.transform(w, lambda x, i: name(x, i, w))))
    return secrets.union(_choices(docs, n_docs).select(names.alias("sample"), F.lit(0).alias("secret")))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character after each other one.

    The counts that reach the driver are bounded by the alphabet: two per pair of characters.
    """
    pair = F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length("sample") - 1, F.lit(1))), lambda i: F.substring("sample", i, F.lit(2))
    ))
    rows = samples.select("secret", pair.alias("pair")).groupBy("secret", "pair").count().collect()
    counts = np.full((2, len(ALPHABET), len(ALPHABET)), 0.2)
    for secret, pair, count in rows:
        at = [ALPHABET.find(c) for c in pair]
        if len(at) == 2 and min(at) >= 0:
            counts[secret][tuple(at)] += count
    chances = np.log(counts / counts.sum(2, keepdims=True))
    return (chances[1] - chances[0]).round(4).ravel().tolist()


def _ratio(string: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio over a string's pairs of neighbours."""
    at = lambda i: F.instr(F.lit(ALPHABET), F.substring(string, i, F.lit(1))) - 1
    last = F.char_length(string) - 1
    total = F.aggregate(
        F.sequence(F.lit(1), last), F.lit(0.0), lambda x, i: x + F.get(ratios, at(i) * len(ALPHABET) + at(i + 1))
    )
    return total / last


def _replaced(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """The text with every span, ordered by start, replaced by `new` of the span and the end of all earlier ones.

    Finding a place in a text means to read it up to there. So the text is cut into short parts
    first, and what lies between two spans is taken from those parts that it touches.
    """
    def between(parts: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PART).cast("int")
        near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(near, (start % PART + 1).cast("int"), (end - start).cast("int"))).otherwise("")

    def joined(parts: Column, spans: Column, done: Column) -> Column:
        pieces = F.zip_with(spans, done, lambda span, at: F.concat(between(parts, at, span["start"]), new(span, at)))
        rest = between(parts, _most(spans["end"]), F.char_length(text).cast("long"))
        return F.concat(F.array_join(pieces, ""), rest)

    parts = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % PART), F.lit(0))
    cut = _let(parts, lambda p: _let(_before(spans["end"], _most), lambda done: joined(p, spans, done)))
    return F.when(F.size(spans) == 0, text).otherwise(cut)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of all spans; every other character keeps its place."""
    return _replaced(text, spans, lambda span, done: F.repeat(
        F.lit(" "), F.greatest(span["end"] - F.greatest(done, span["start"]), F.lit(0)).cast("int")
    ))


def _random_spans(text: Column, ratios: list[float]) -> Column:
    """Runs that the models call random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    return _spans(
        text, "random", len(PATTERNS), CANDIDATE, 0, lambda x: ~x.rlike("^[0-9a-f]+$") & (_ratio(x, table) >= LEAST_RATIO)
    )


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The input's columns as the struct `row`, with `base` (spans of the patterns) and `spans` (all spans).

    A span has start, end, kind and the kind's rank, and both arrays are ordered by start and rank.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    by_kind = [_spans(F.col("text"), kind, rank, *rest) for rank, (kind, *rest) in enumerate(PATTERNS)]
    rows = rows.select("row", "text", F.sort_array(F.concat(*by_kind)).alias("base"))
    # What the patterns have found is cut out first, so that a key joined to it is judged by itself.
    rows = rows.select("row", "base", _blanked(F.col("text"), F.col("base")).alias("text"))
    found = _random_spans(F.col("text"), ratios)
    return rows.select("row", "base", F.sort_array(F.concat("base", found)).alias("spans"))


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with `mark` in place of every secret in `text`."""
    clean = _replaced(
        F.col("row.text"), F.col("spans"), lambda span, done: F.when(span["start"] >= done, F.lit(mark)).otherwise("")
    )
    found = find_secrets(docs, ratios)
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def joined_spans(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _has_rank(rank: int) -> Callable[[Column], Column]:
    return lambda span: span["rank"] == rank


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents, with models trained on their words.

    Columns: doc_id, how many spans each pattern has (n_assign, n_access, n_hex), base_sha256
    (digest of the patterns' joined spans) and spans (all joined spans).
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_samples(docs)))
    counts = [
        F.size(F.filter("base", _has_rank(rank))).cast("long").alias(f"n_{kind}")
        for rank, (kind, *_) in enumerate(PATTERNS)
    ]
    digest = F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256")
    return found.select("row.doc_id", *counts, digest, joined_spans(F.col("spans")).alias("spans"))
