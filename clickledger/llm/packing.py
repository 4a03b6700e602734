"""Pack tokenised documents into training sequences whose attention costs are balanced.

A sequence holds at most 2048 tokens, and each document in it attends to itself only, so a
document costs its length (projections) plus the square of it (attention). Tasks pack the
documents of their own partition in windows; nothing is shuffled:

1. Every document is tokenised and closed with an end id. Full stretches of 2048 tokens of
   a long document are sequences of their own; what is left of each document waits.
2. Once a window of waiting tokens is full, it gets sequences that hold exactly these tokens:
   full ones, and for the remainder one sequence per binary digit. Lengths that are powers of
   two need no padding, so none is left.
3. The waiting documents are taken in descending order of cost. Each goes to the sequence of
   lowest cost that can still take it; one that fits nowhere is cut.

Sequences are numbered by partition and place in it. A rerun task numbers them alike when its
rows come in the same order, as they do from files. A null or empty text is only its end id,
repeated rows are documents of their own, and an empty table gives an empty result. Only the id
and text columns are read. Memory follows the window or the longest text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickledger.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Tokens of a full sequence; a power of two.
CAPACITY = 2048
#: Id that closes every document.
END_ID = 1
#: Tokens that wait before they are packed together.
WINDOW = 1 << 22
#: A token's projections cost as much as attention to this many tokens (six times a model width of 1024).
LINEAR = 6 * 1024
#: Distinct words whose ids a Python worker keeps before it starts afresh, and the longest it keeps.
CACHE_WORDS = 1_000_000
CACHE_BYTES = 64
#: Bytes of a long text that are split into words at a time.
PART_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Words of these characters fall apart into letters, single digits and signs wherever they
# stand. An apostrophe can open a contraction, so words with one are left to the tokenizer.
_PLAIN = re.compile(r"[!-&(-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")
_UNITS = re.compile(r"[a-z\u00DF-\u00F6\u00F8-\u00FF]+|[0-9]|[^a-z0-9\u00DF-\u00F6\u00F8-\u00FF]+")


class WordIds(dict):
    """Packed ids (unsigned 32-bit, little-endian) of words, for a lower-casing tokenizer that drops white space."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not _PLAIN.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        elif (units := _UNITS.findall(text.lower())) != [text]:
            packed = b"".join([self[unit.encode()] for unit in units])
        else:
            unit = text if text.isascii() else self.letters.pre_tokenize_str(text)[0][0]
            ids = [token.id for token in self.model.tokenize(unit)]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHE_BYTES:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text, split at white space part by part."""
        parts, at = [], 0
        while at < len(text):
            space = _SPACE.search(text, at + PART_BYTES)
            end = space.start() if space else len(text)
            parts += map(self.__getitem__, text[at:end].split())
            at = end
        return b"".join(parts)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The word table of this Python worker, which its later tasks use again."""
    return WordIds(path)


def cost(tokens: np.ndarray | int) -> np.ndarray | int:
    """Linear plus quadratic cost of a piece that attends to itself."""
    return tokens * (LINEAR + tokens)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that put all tokens into sequences without padding."""
    full, rest = divmod(int(lengths.sum()), capacity)
    digits = [1 << k for k in range(capacity.bit_length()) if rest >> k & 1]
    room = np.array([capacity] * full + digits[::-1], np.int64)
    size = room.copy()
    # A short sequence counts as if the room that it lacks were taken.
    spent = LINEAR * (capacity - room).astype(float)
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            at = int(np.where(room >= left, spent, np.inf).argmin())
            if room[at] < left:
                at = int(room.argmax())
            taken = min(left, int(room[at]))
            pieces.append((document, start, taken, at, int(size[at] - room[at])))
            room[at] -= taken
            spent[at] += cost(taken)
            start, left = start + taken, left - taken
    return pieces


class Packer:
    """The waiting documents of one task, and the number of its next sequence."""

    def __init__(self, first: int, kind: pa.DataType):
        self.next, self.kind = first, kind
        self.waiting, self.tokens = [], 0

    def add(self, doc_id: object, ids: bytes) -> Iterator[tuple]:
        """Take a document in; returns the pieces that fill sequences of their own."""
        total = len(ids) // 4
        whole = total - total % CAPACITY
        for start in range(0, whole, CAPACITY):
            yield doc_id, start, CAPACITY, total, self.next, 0, ids[4 * start : 4 * (start + CAPACITY)]
            self.next += 1
        if whole < total:
            self.waiting.append((doc_id, whole, total, ids[4 * whole :]))
            self.tokens += total - whole

    def flush(self) -> Iterator[tuple]:
        """Pack all waiting documents."""
        lengths = np.array([len(ids) // 4 for *_, ids in self.waiting], np.int64)
        last = self.next
        for document, start, length, sequence, offset in pack(lengths):
            doc_id, before, total, ids = self.waiting[document]
            last = max(last, self.next + sequence + 1)
            yield doc_id, before + start, length, total, self.next + sequence, offset, ids[4 * start : 4 * (start + length)]
        self.next, self.waiting, self.tokens = last, [], 0

    def batch(self, pieces: list[tuple]) -> pa.RecordBatch:
        kinds = [self.kind, *[pa.int64()] * 5, pa.binary()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*pieces), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: doc_id; start, the document's tokens before the piece; length; doc_tokens, the
    document's tokens with its end id; sequence_id; offset, the piece's place in the sequence;
    ids, packed as little-endian unsigned 32-bit integers.
    """
    end = struct.pack("<I", END_ID)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        packer = None
        for batch in batches:
            packer = packer or Packer(TaskContext.get().partitionId() << 32, batch["doc_id"].type)
            done = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary())):
                done += packer.add(doc_id, words.encode(text.as_py() or b"") + end)
                if packer.tokens >= WINDOW:
                    done += packer.flush()
            if done:
                yield packer.batch(done)
        if packer and packer.waiting:
            yield packer.batch(list(packer.flush()))

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.mapInArrow(packed, f"doc_id {kind}, {columns}")


def document_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; see `pack_documents`. `ids_crc32` is a checksum of each piece's packed ids.

    The tokenizer file is read from `tokenizer_dir`, by default the folder in TOKENIZER_DIR, which
    every executor must have.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(read_table(spark, base_dir, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
