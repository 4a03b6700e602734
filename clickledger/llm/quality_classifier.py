"""Quality probability of whole texts from a byte-level convolutional network.

Every byte enters as a learned vector plus one flag: whether the four bytes from there on
stood a few bytes earlier, which marks mechanical repetition. Learned filters read overlapping
chunks of 16 bytes, 8 apart, over the whole text; each filter keeps its largest response, and
a logistic unit turns those maxima into one probability. Training and scoring are NumPy code:
training runs once on a bounded sample of labelled texts, scoring inside Spark tasks.

A null or empty text has no chunk, so all its maxima are 0 and its score is the network's bias.
Repeated rows get equal scores. An empty table gives an empty result. Only the id and text
columns are read; others cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.arrays import flat, pieces
from clickledger.sources.tables import read_table

#: Bytes between chunk starts; a chunk is two steps long.
STEP = 8
CODE_SIZE = 6
FILTERS = 24
#: Repeats are looked for this many bytes back.
LAGS = range(3, 33)

#: Labelled texts per class that training takes at most, and the longest text it takes.
TRAIN_ROWS = 2000
TRAIN_BYTES = 30_000


@dataclass
class Network:
    """Weights: byte vectors, filters over the first and second half of a chunk, and the logistic unit."""

    codes: np.ndarray
    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _repeats(data: np.ndarray) -> np.ndarray:
    """1 where the next four bytes also stand a few bytes earlier, else 0."""
    grams = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(3, np.uint8)), 4)
    grams = np.ascontiguousarray(grams).view(np.uint32).ravel()
    found = np.zeros(len(data), bool)
    for lag in LAGS:
        found[lag:] |= grams[lag:] == grams[:-lag]
    return found & (data > 0)


def lay_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in rows of STEP bytes, each text followed by an empty row, and every text's first row."""
    sizes = np.diff(offsets)
    rows = np.concatenate([[0], np.cumsum(-(-sizes // STEP) + 1)])
    padded = np.zeros(rows[-1] * STEP, np.uint8)
    padded[np.arange(len(data)) + np.repeat(rows[:-1] * STEP - offsets[:-1], sizes)] = data
    return padded, rows


def _inputs(net: Network, padded: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    x = np.empty((len(padded), CODE_SIZE + 1), np.float32)
    x[:, :CODE_SIZE] = net.codes[padded]
    x[:, CODE_SIZE] = repeats
    return x.reshape(-1, STEP * (CODE_SIZE + 1))


def _responses(net: Network, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each filter's response to each chunk; a text's closing empty row counts as no response."""
    found = x @ net.first + net.bias
    found[:-1] += x[1:] @ net.second
    found[rows[1:] - 1] = 0
    return np.maximum(found, 0, out=found)


def probabilities(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded, rows = lay_out(data, offsets)
    found = _responses(net, _inputs(net, padded, _repeats(padded)), rows)
    pooled = np.maximum.reduceat(found, rows[:-1], axis=0)
    return 1 / (1 + np.exp(-(pooled.astype(np.float64) @ net.out + net.out_bias)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 10, seed: int = 7) -> Network:
    """Fit by Adam on the logistic loss, both classes weighted alike; gradients flow to the winning chunks only."""
    rng = np.random.default_rng(seed)
    width = STEP * (CODE_SIZE + 1)
    net = Network(
        rng.normal(0, 0.5, (256, CODE_SIZE)).astype(np.float32),
        rng.normal(0, 0.15, (width, FILTERS)).astype(np.float32),
        rng.normal(0, 0.15, (width, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    names = list(vars(net))
    moments = {k: [np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))] for k in names}
    positive = max(labels.sum(), 1)
    weights = np.where(labels == 1, len(labels) / (2 * positive), len(labels) / (2 * max(len(labels) - positive, 1)))
    laid = [lay_out(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    repeats = [_repeats(x) for x in laid]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            some = order[at : at + 32]
            rows = np.concatenate([[0], np.cumsum([len(laid[i]) // STEP for i in some])])
            padded = np.concatenate([laid[i] for i in some])
            x = _inputs(net, padded, np.concatenate([repeats[i] for i in some]))
            found = _responses(net, x, rows)
            best = np.stack([found[a:b].argmax(0) + a for a, b in zip(rows[:-1], rows[1:])])
            pooled = np.take_along_axis(found, best, 0)
            p = 1 / (1 + np.exp(-(pooled @ net.out + net.out_bias)))
            error = ((p - labels[some]) * weights[some] / len(some)).astype(np.float32)
            grads = {"out": pooled.T @ error + 1e-4 * net.out, "out_bias": error.sum(keepdims=True)}
            back = error[:, None] * net.out * (pooled > 0)
            after = np.minimum(best + 1, len(x) - 1)
            grads["bias"] = back.sum(0)
            grads["first"] = np.einsum("df,dfw->wf", back, x[best])
            grads["second"] = np.einsum("df,dfw->wf", back, x[after])
            grads["codes"] = np.zeros_like(net.codes)
            rows_of_bytes = padded.reshape(-1, STEP)
            for place, filters in ((best, net.first), (after, net.second)):
                to = (back[:, :, None] * filters.T).reshape(*back.shape, STEP, CODE_SIZE + 1)[..., :CODE_SIZE]
                np.add.at(grads["codes"], rows_of_bytes[place], to)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for k in names:
                m, v = moments[k]
                m += 0.1 * (grads[k] - m)
                v += 0.01 * (grads[k] ** 2 - v)
                getattr(net, k)[...] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, longest: int = TRAIN_BYTES) -> Network:
    """Train on at most `rows` labelled documents per class, taken by a hash of their id.

    `labels` holds doc_id and quality (0 or 1); other rows are ignored. Texts above `longest`
    bytes are scored but not trained on, which bounds what the driver receives.
    """
    kept = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = None
    for label in (0, 1):
        some = kept.where(F.col("quality") == label).orderBy(*by_hash).limit(rows)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, longest))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    texts = [x.encode() for x in sample["text"].to_pylist()]
    return train([texts[i] for i in order], sample["quality"].to_numpy().astype(np.float32)[order])


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id and score (0 to 1) of every row's whole text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                score = probabilities(net, *flat(piece["text"]))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score)], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_quality(docs: DataFrame, net: Network, least: float = 0.5) -> DataFrame:
    """The rows whose text scores at least `least`, with all their columns."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield piece.filter(pa.array(probabilities(net, *flat(piece["text"])) >= least))

    return docs.mapInArrow(judged, docs.schema)


def is_held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether the id's CRC-32 puts a document into the part that no label is learned from."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(True))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a network trained on labelled documents outside the held-out third.

    Columns: doc_id, held_out, score (0 to 1, higher is better), predicted (1 from a score of 0.5).
    """
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out())
    scores = score_quality(docs, fit_quality(docs, labels))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
