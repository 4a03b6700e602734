"""Passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the bytes of a text and cuts it where the hash says so. Cuts depend on
the 16 bytes before them only, so text inserted or removed moves chunks but doesn't change
the others. Every two neighbouring chunks give a digest. Where a digest also occurs in a
document with a smaller id, the text repeats that document; touching repeats are joined, and
those of at least 100 bytes are passages. Repeats within one document are left alone.

A null or empty text has no chunks. A null doc_id takes no part. Rows with the same doc_id are
one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickledger.llm.arrays import flat, pieces, slice_hashes, window_hashes
from clickledger.sources.tables import read_table

#: The hash proposes a cut after one byte in 16; a cut needs this distance to the proposal before it.
CUT_BITS = 4
LEAST_CHUNK = 8
MOST_CHUNK = 512
#: Least length of a passage in bytes.
LEAST_PASSAGE = 100
#: The most used digests, whose first documents are broadcast instead of gathering all uses in one task.
HOT_DIGESTS = 10_000

_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start in a flat batch; every text that isn't empty starts one.

    The rolling hash of the last 16 bytes, sum of gear[byte] << age, is built by doubling: the
    hash of 2n bytes is that of the last n plus the shifted one of the n before.
    """
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        before = rolled[:-width] << np.uint16(width)
        rolled = rolled.copy()
        rolled[width:] += before
    proposed = np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + 1
    far = np.diff(proposed, prepend=-LEAST_CHUNK) >= LEAST_CHUNK
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts = np.union1d(proposed[far & (proposed < len(data))], firsts)
    # Text without cuts is divided evenly from the last cut on.
    sizes = np.diff(np.append(starts, len(data)))
    parts = -(-sizes // MOST_CHUNK)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + within * MOST_CHUNK


def chunk_pairs(docs: DataFrame) -> DataFrame:
    """doc_id, start and size in bytes, and digest of every two neighbouring chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, offsets = flat(piece["text"])
                starts = chunk_starts(data, offsets)
                if len(starts) < 2:
                    continue
                ends = np.append(starts[1:], len(data))
                digests = window_hashes(slice_hashes(data, starts, ends), 2)
                texts = np.searchsorted(offsets, starts, "right") - 1
                inside = np.flatnonzero(texts[1:] == texts[:-1])
                of = texts[inside]
                columns = [
                    piece["doc_id"].take(pa.array(of)),
                    pa.array((starts[inside] - offsets[of]).astype(np.int32)),
                    pa.array((ends[inside + 1] - starts[inside]).astype(np.int32)),
                    pa.array(digests[inside].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "size", "digest"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, start int, size int, digest long")


def repeated_pairs(pairs: DataFrame, hot_digests: int = HOT_DIGESTS) -> DataFrame:
    """The pairs whose digest also occurs in a document with a smaller id; `first` is the smallest such id.

    Uses of a digest meet in one task only if it isn't among the most used ones. Those get their first
    document by broadcast, and their rows are dealt evenly.
    """
    # Both branches below read the count and no null digests, so that they can share one shuffle.
    uses = pairs.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("uses")
    )
    firsts = uses.where("uses > 1 AND first < last")
    hot = firsts.orderBy(F.desc("uses")).limit(hot_digests).select("digest", F.col("first").alias("hot_first"))
    marked = pairs.join(F.broadcast(hot), "digest", "left").where("hot_first IS NULL OR doc_id > hot_first")
    # The key of a hot row only deals it to a task; what it may match there is not looked at.
    key = F.when(F.col("hot_first").isNull(), F.col("digest")).otherwise(F.xxhash64("doc_id", "start"))
    dealt = marked.select("doc_id", "start", "size", "hot_first", key.alias("digest"))
    joined = dealt.join(firsts.select("digest", "first"), "digest", "left")
    return joined.select("doc_id", "start", "size", F.coalesce("hot_first", "first").alias("first")).where("doc_id > first")


def find_passages(docs: DataFrame, least: int = LEAST_PASSAGE) -> DataFrame:
    """Repeated passages: doc_id, start and end (bytes of the UTF-8 text, end exclusive) and first_doc_id.

    `first_doc_id` is the least id among the documents that the passage's parts occur in first.
    """
    repeated = repeated_pairs(chunk_pairs(docs))
    in_order = Window.partitionBy("doc_id").orderBy("start", "size")
    reached = F.max(F.col("start") + F.col("size")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = repeated.select("doc_id", "start", "size", "first", (F.col("start") > reached).cast("int").alias("gap"))
    number = F.coalesce(F.sum("gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    passages = marked.withColumn("number", number).groupBy("doc_id", "number").agg(
        F.min("start").cast("long").alias("start"),
        F.max(F.col("start") + F.col("size")).cast("long").alias("end"),
        F.min("first").alias("first_doc_id"),
    )
    return passages.where(F.col("end") - F.col("start") >= least).drop("number")


def drop_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The same rows and columns, with the passages cut out of `text`; bytes of a split character go too."""
    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
    )
    rows = docs.select(F.struct("*").alias("row")).join(cuts, F.col("row.doc_id") == F.col("cut_id"), "left")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch["row"].field("text").to_pylist(), batch["cuts"].to_pylist()):
                if cuts and text:
                    data, at, kept = text.encode(), 0, []
                    for cut in cuts:
                        kept.append(data[at : cut["start"]])
                        at = cut["end"]
                    text = b"".join([*kept, data[at:]]).decode("utf-8", "ignore")
                texts.append(text)
            fields = [pa.array(texts, pa.string()) if f.name == "text" else c
                      for f, c in zip(batch["row"].type, batch["row"].flatten())]
            yield pa.RecordBatch.from_arrays(fields, names=[f.name for f in batch["row"].type])

    return rows.select("row", "cuts").mapInArrow(cleaned, docs.schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of all documents that repeat an earlier document; see `find_passages`."""
    return find_passages(read_table(spark, base_dir, "documents"))
