"""Language-model scores of whole texts from a probabilistic suffix tree over bytes.

The model predicts each byte of a text from the bytes before it, with contexts of up to six
bytes. Counts come from all training texts. A context is retained when its next-byte
distribution diverges enough from that of its longest proper suffix, however rare it is; each
distribution is smoothed with the one below it, down to equal chances for all bytes. A text is
scored with the longest retained suffix at every place. Texts are lower-cased (A-Z), words are
joined by one space, and an end symbol closes every text. Words seen in training are symbols of
their own as well: a word's chance is made up of what the tree says of its bytes (four fifths) and
its share of all words.

Only contexts of up to two bytes, whose number the alphabet bounds, are gathered in one place.
Longer ones are worked out in tasks that each hold whole branches of the tree. The chances of the
most frequent byte sequences are sent to all tasks, those of all others are joined.

Beside it stands a plain word model with add-one smoothing. Few words make up most tokens: the
most frequent ones are sent to all tasks, and the counts of all other words are joined.

A null or empty text is its end symbol alone. Repeated rows count and score one by one; a null
doc_id is held out. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.arrays import LOWER, flat, pieces, slice_hashes, word_bounds
from clickledger.llm.storage import written
from clickledger.sources.tables import read_table

DEPTH = 6
#: Contexts up to this length are gathered on the driver; their number is bounded by the alphabet.
SHALLOW = 2
#: At most so many words, and contexts with their next byte, are sent to all tasks; the others are joined.
LARGEST = 1_000_000
LARGEST_TREE = 3_000_000
#: Byte sequences that a task works on at a time (more only for a single larger branch).
BRANCH_ROWS = 500_000
#: Least gain in nats over all of a context's occurrences for it to be retained.
LEAST_GAIN = 3.0
#: Strength of the shorter context's distribution in a longer one's, in observations.
SMOOTHING = 1.0

#: The word hash that stands for the end of a text.
END_WORD = np.uint64(0)
_WORD, _GRAM = 0, 1
LN10 = float(np.log(10))
#: Weight of whole words beside the tree.
WHOLE = 0.2


def symbols(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one byte array, the place of each text with the total at the end, and the place of each word.

    Zeros stand before a text (as many as the deepest context needs) and, once, for its end.
    """
    sizes = ends - starts + 1  # a word and the space or end behind it
    texts = len(firsts) - 1
    total = np.concatenate([[0], np.cumsum(sizes)])
    # Texts without words hold the end symbol only.
    lengths = np.maximum(total[firsts[1:]] - total[firsts[:-1]], 1)
    places = np.concatenate([[0], np.cumsum(lengths + DEPTH)])
    laid = np.zeros(places[-1], np.uint8)
    words = np.repeat(np.arange(texts), np.diff(firsts))
    to = places[words] + DEPTH + total[:-1] - total[firsts[words]]
    chars = ends - starts
    within = np.arange(chars.sum()) - np.repeat(np.cumsum(chars) - chars, chars)
    laid[np.repeat(to, chars) + within] = np.maximum(data[np.repeat(starts, chars) + within], 1)
    last = np.zeros(len(starts), bool)
    last[firsts[1:][np.diff(firsts) > 0] - 1] = True
    laid[(to + chars)[~last]] = 0x20
    return laid, places, to


def grams(laid: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Every symbol with the DEPTH symbols before it, packed into an integer; the symbol is the lowest byte."""
    packed = np.zeros(len(laid), np.uint64)
    for back in range(DEPTH, -1, -1):
        packed <<= np.uint64(8)
        packed[back:] |= laid[: len(laid) - back]
    real = np.ones(len(laid), bool)
    real[(places[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return packed[real]


def read_words(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Word hashes, the index of each text's first word, and the symbols with the places of texts and words."""
    data, offsets = flat(piece["text"])
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    return slice_hashes(data, starts, ends), firsts, *symbols(data, starts, ends, firsts)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)


def count_corpus(docs: DataFrame) -> DataFrame:
    """kind (word or gram), key and count over all texts. Tasks add up their own counts first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_WORD: [], _GRAM: []}

        def given(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = _merged(held[kind])
            held[kind] = []
            for at in range(0, len(keys), 100_000):
                some = slice(at, at + 100_000)
                columns = [np.full(len(keys[some]), kind, np.int32), keys[some].view(np.int64), counts[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "key", "n"])

        for batch in batches:
            for piece in pieces(batch):
                words, firsts, laid, places, _ = read_words(piece)
                keys, counts = np.unique(words, return_counts=True)
                ends = np.array([END_WORD]), np.array([len(firsts) - 1])
                held[_WORD] += [(keys, counts), ends]
                held[_GRAM].append(np.unique(grams(laid, places), return_counts=True))
                for kind in held:
                    if len(held[kind]) > 12:
                        held[kind] = [_merged(held[kind])]
                        if len(held[kind][0][0]) > 1_000_000:
                            yield from given(kind)
        for kind in held:
            if held[kind]:
                yield from given(kind)

    return docs.select("text").mapInArrow(counted, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n")
    )


@dataclass
class SuffixTree:
    """For each depth the retained contexts, their weight on shorter ones, and the seen next symbols with their share."""

    contexts: list[np.ndarray]
    rest: list[np.ndarray]
    nexts: list[np.ndarray]
    shares: list[np.ndarray]

    def chances(self, keys: np.ndarray) -> np.ndarray:
        """Probability of the lowest byte of each packed gram given the bytes above it."""
        found = np.full(len(keys), 1 / 256)
        left = np.arange(len(keys))
        for depth in range(len(self.contexts)):
            own = keys[left] & _lowest(depth + 1)
            at, known = _look_up(self.contexts[depth], own >> np.uint64(8))
            # Where a context isn't retained, no longer one is.
            left, own, at = left[known], own[known], at[known]
            place, seen = _look_up(self.nexts[depth], own)
            found[left] = np.where(seen, self.shares[depth][place], 0.0) + self.rest[depth][at] * found[left]
        return found


def _lowest(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _gains(group: np.ndarray, counts: np.ndarray, sums: np.ndarray, below: np.ndarray) -> np.ndarray:
    """For each context what its own distribution gains over the one below it, in nats over all occurrences."""
    seen = counts > 0
    group, counts = group[seen], counts[seen]
    return np.bincount(group, counts * np.log(counts / sums[group] / below[seen]), len(sums))


def fit_tree(counts: DataFrame) -> SuffixTree:
    """The tree's contexts of up to SHALLOW bytes, retained by their divergence, from the shortest on.

    A context whose suffix isn't retained isn't either, so that suffixes form a tree.
    """
    cut = F.col("key").bitwiseAND(int(_lowest(SHALLOW + 1))).alias("key")
    rows = counts.where(F.col("kind") == _GRAM).groupBy(cut).agg(F.sum("n").alias("n")).toArrow()
    grams, n = rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy().astype(np.float64)
    nothing = np.array([np.iinfo(np.uint64).max], np.uint64)
    tree = SuffixTree([], [], [], [])
    for depth in range(SHALLOW + 1):
        keys, at = np.unique(grams & _lowest(depth + 1), return_inverse=True)
        found = np.bincount(at, n, len(keys))
        contexts, group = np.unique(keys >> np.uint64(8), return_inverse=True)
        sums = np.bincount(group, found, len(contexts))
        kept = np.ones(len(contexts), bool)
        if depth:
            kept = _gains(group, found, sums, tree.chances(keys)) >= LEAST_GAIN
            kept &= _look_up(tree.contexts[depth - 1], contexts & _lowest(depth - 1))[1]
        inside = kept[group]
        tree.contexts.append(np.append(contexts[kept], nothing))
        tree.rest.append(np.append(SMOOTHING / (sums[kept] + SMOOTHING), 0.0))
        tree.nexts.append(np.append(keys[inside], nothing))
        tree.shares.append(np.append(found[inside] / (sums[group] + SMOOTHING)[inside], 0.0))
    return tree


def branch_chances(tree: SuffixTree, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of each gram's lowest byte by contexts of all lengths.

    The grams must hold all those seen in training whose contexts end in the same SHALLOW + 1
    bytes. A gram may stand there with no count, to ask for its chance.
    """
    chances = tree.chances(grams)
    inside = _look_up(tree.contexts[SHALLOW], grams >> np.uint64(8) & _lowest(SHALLOW))[1]
    for depth in range(SHALLOW + 1, DEPTH + 1):
        keys, first, at = np.unique(grams & _lowest(depth + 1), return_index=True, return_inverse=True)
        n, below = np.bincount(at, counts, len(keys)), chances[first]
        contexts, group = np.unique(keys >> np.uint64(8), return_inverse=True)
        sums = np.bincount(group, n, len(contexts))
        kept = (_gains(group, n, sums, below) >= LEAST_GAIN)[group] & inside[first]
        chances = np.where(kept, (n + SMOOTHING * below) / (sums[group] + SMOOTHING), below)[at]
        inside = kept[at]
    return chances


def gram_chances(tree: Broadcast[SuffixTree], rows: DataFrame) -> DataFrame:
    """kind, key and value (log10 of the chance) of the asked grams, from key, n and asked of all grams."""

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size, enough = [], 0, BRANCH_ROWS
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= enough:
                table = pa.Table.from_batches(held)
                ends = table["key"].to_numpy() >> 8 & int(_lowest(SHALLOW + 1))
                last = int(np.searchsorted(ends, ends[-1]))
                if last:
                    yield table.slice(0, last)
                held, size = table.slice(last).to_batches(), len(table) - last
                enough = max(BRANCH_ROWS, 2 * size)
        if size:
            yield pa.Table.from_batches(held)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in branches(batches):
            keys, asked = table["key"].to_numpy(), table["asked"].to_numpy()
            chances = branch_chances(tree.value, keys.astype(np.uint64), table["n"].to_numpy().astype(np.float64))
            columns = [np.full(asked.sum(), _GRAM, np.int32), keys[asked], np.log10(chances[asked])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "key", "value"])

    end = F.shiftrightunsigned("key", 8).bitwiseAND(int(_lowest(SHALLOW + 1)))
    rows = rows.select("key", "n", "asked").repartition(end).sortWithinPartitions(end)
    return rows.mapInArrow(judged, "kind int, key long, value double")


def least_count(table: DataFrame, most: int) -> int:
    """The least n that at most `most` rows reach. Few different counts exist: their sum is at least quadratic in them."""
    rows = table.groupBy("n").count().toArrow()
    n, size = rows["n"].to_numpy(), rows["count"].to_numpy()
    order = np.argsort(-n)
    fitting = np.cumsum(size[order]) <= most
    if fitting.all():
        return 0
    return int(n[order][np.argmin(fitting)]) + 1


def is_held_out(doc_id: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether the id's CRC-32 keeps a document out of training."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(True))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (word model) and score (suffix tree), both as log10.

    Rows that share a doc_id are scored one by one.
    """
    counts = written(count_corpus(training), "corpus-counts")
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where((F.col("n") >= least_count(words, LARGEST)) | (F.col("key") == 0)).toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    nothing = np.array([np.iinfo(np.uint64).max], np.uint64)
    known = np.append(keys[order], nothing)
    logs = np.append(np.log10(frequent["n"].to_numpy()[order] + 1.0), 0.0)
    per_token = float(np.log10(total + distinct + 1.0))
    n_ends = int(frequent["n"].to_numpy()[keys == END_WORD].sum())
    end = float(np.log10(n_ends + 1.0))
    n_words = total - n_ends
    # log10 of the number of words, and of the chances that a text ends or goes on behind one.
    word_total = float(np.log10(n_words + distinct + 1.0))
    closing, going = float(np.log10((n_ends + 1) / (total + 2))), float(np.log10((n_words + 1) / (total + 2)))
    spark = docs.sparkSession
    tree = spark.sparkContext.broadcast(fit_tree(counts))
    found = counts.where(F.col("kind") == _GRAM).select("key", "n")
    # Key 0 is an empty text's end.
    lone = spark.range(1).select(F.col("id").alias("key"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    asked = found.withColumn("asked", F.col("n") >= least_count(found, LARGEST_TREE)).union(lone)
    common = gram_chances(tree, asked).toArrow()
    sequences, first = np.unique(common["key"].to_numpy().astype(np.uint64), return_index=True)
    shared = spark.sparkContext.broadcast((known, logs, sequences, common["value"].to_numpy()[first]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, sequences, chances = shared.value
        for batch in batches:
            for piece in pieces(batch):
                hashes, firsts, laid, places, to = read_words(piece)
                at, found = _look_up(known, hashes)
                sums = np.concatenate([[0.0], np.cumsum(np.where(found, logs[at], 0.0))])
                seen = np.concatenate([[0], np.cumsum(found)])
                keys, where = np.unique(grams(laid, places), return_inverse=True)
                place, common = _look_up(sequences, keys)
                bits = np.concatenate([[0.0], np.cumsum(np.where(common, chances[place], 0.0)[where])])
                missing = ~common[where]
                gaps = np.concatenate([[0], np.cumsum(missing)])
                steps = places - DEPTH * np.arange(len(places))
                # What each word and the space or end behind it add, as the tree and as word shares see them.
                texts = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                begin = to - DEPTH * (texts + 1)
                last = np.zeros(len(to), bool)
                last[firsts[1:][np.diff(firsts) > 0] - 1] = True
                until = np.where(last, steps[texts + 1], np.append(begin[1:], 0)[: len(to)])
                spelled = bits[until] - bits[begin]
                whole = np.where(found, logs[at], 0.0) - word_total + np.where(last, closing, going)
                mean = np.logaddexp(spelled * LN10 + np.log(1 - WHOLE), whole * LN10 + np.log(WHOLE)) / LN10
                # Words that need a joined count or chance are left open.
                is_open = ~found | (gaps[until] > gaps[begin])
                left = np.flatnonzero(is_open)
                sequence_lists = pa.ListArray.from_arrays(
                    pa.array(np.append(gaps[begin[left]], gaps[-1]).astype(np.int32)),
                    pa.array(keys[where[missing]].view(np.int64)),
                )
                open_words = pa.StructArray.from_arrays(
                    [pa.array(hashes[left].view(np.int64), mask=found[left]), pa.array(whole[left]), pa.array(spelled[left]), sequence_lists],
                    names=["word", "whole", "spelled", "grams"],
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(left, firsts).astype(np.int32)), open_words)
                gained = np.concatenate([[0.0], np.cumsum(np.where(is_open, 0.0, mean))])
                empty = np.diff(firsts) == 0
                score = np.diff(gained[firsts]) + np.where(empty, np.diff(bits[steps]), 0.0)
                columns = [
                    pa.array(np.diff(firsts) + 1), pa.array(np.diff(seen[firsts])), pa.array(np.diff(sums[firsts]) + end),
                    pa.array(score), lists,
                ]
                names = ["doc_id", "n_tokens", "n_frequent", "frequent", "score", "open"]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *columns], names=names)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    scores = rows.mapInArrow(
        scored,
        f"doc_id {kind}, n_tokens long, n_frequent long, frequent double, score double, "
        "open array<struct<word:long,whole:double,spelled:double,grams:array<long>>>",
    )
    scores = written(scores.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scores.select("row", F.explode("open.grams").alias("grams")).select(F.explode("grams").alias("key")).distinct()
    asked = found.withColumn("asked", F.lit(False)).union(
        rare.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    )
    values = words.select(F.lit(_WORD).alias("kind"), "key", F.log10(F.col("n") + 1.0).alias("value"))
    closed = close_words(scores, values.union(gram_chances(tree, asked)))
    ended = F.lit(int(end > 0))
    return scores.drop("open").join(closed, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + ended).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"),
    )


def close_words(scores: DataFrame, values: DataFrame) -> DataFrame:
    """For each row with open words: n_rare and logs (for the word model), and gained, what these words add to the score."""
    items = F.concat(
        F.when(F.col("o.word").isNull(), F.array()).otherwise(F.array(F.struct(F.lit(_WORD).alias("kind"), F.col("o.word").alias("key")))),
        F.transform("o.grams", lambda key: F.struct(F.lit(_GRAM).alias("kind"), key.alias("key"))),
    )
    parts = scores.select("row", F.posexplode("open").alias("place", "o")).select(
        "row", "place", "o.whole", "o.spelled", F.explode(items).alias("item")
    )
    is_word = F.col("kind") == _WORD
    by_word = parts.select("row", "place", "whole", "spelled", "item.*").join(values, ["kind", "key"], "left").groupBy("row", "place").agg(
        F.max(is_word).alias("rare"),
        F.max(F.when(is_word, F.col("value"))).alias("log"),
        F.max("whole").alias("whole"),
        (F.max("spelled") + F.coalesce(F.sum(F.when(~is_word, F.col("value"))), F.lit(0.0))).alias("spelled"),
    )
    spelled = F.col("spelled") + math.log10(1 - WHOLE)
    # A word without a count in training has its spelling only.
    whole = F.col("whole") + F.when(F.col("rare"), F.col("log")).otherwise(0.0) + math.log10(WHOLE)
    most = F.greatest(spelled, whole)
    both = most + F.log10(F.pow(F.lit(10.0), spelled - most) + F.pow(F.lit(10.0), whole - most))
    return by_word.groupBy("row").agg(
        F.count("log").alias("n_rare"), F.sum("log").alias("logs"), F.sum(F.coalesce(both, spelled)).alias("gained")
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by models of those outside the held-out seventh.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    docs = read_table(spark, base_dir, "documents")
    scores = score_texts(docs, docs.where(~is_held_out()))
    return scores.select("doc_id", is_held_out().alias("held_out"), *[c for c in scores.columns if c != "doc_id"])
