"""Byte-level BPE: whole texts to token ids and back, with vectorised pre-tokenisation.

Texts are first cut at the places where the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

starts a match. No regular expression runs: every character belongs to a class, every class
is a transition function between the states of a small automaton, and because functions
compose associatively, a blocked scan finds the state before every character at once. The
slices then go through pair merging, whose results are cached per distinct slice.

A null or empty text has no tokens and decodes to the empty text. Repeated rows get equal
results and an empty table an empty one. Only the id and text columns are read.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.arrays import flat, pieces
from clickledger.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Distinct slices whose ids a task keeps before it starts afresh, and the longest it keeps.
CACHE_SLICES = 500_000
CACHE_BYTES = 64
#: Rank of two parts that do not join.
NO_PAIR = np.iinfo(np.int64).max

# Character classes: letters, numbers, other characters, white space; an apostrophe before
# s, t, m, d or before re, ve, ll; the last white space before a word, as a space or otherwise.
LETTER, NUMBER, OTHER, SPACE, SHORT, LONG, LEAD, LONE = range(8)
# States: which slice is open. CLOSED: none. LEADING: a space that the next word takes.
# ONE_MORE, TWO_MORE: a contraction that still takes one or two letters.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, LEADING, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of that class, and whether a slice starts with it."""
    if kind == LETTER:
        if state == TWO_MORE:
            return ONE_MORE, False
        if state == ONE_MORE:
            return CLOSED, False
        return LETTERS, state not in (LETTERS, LEADING)
    if kind == NUMBER:
        return NUMBERS, state not in (NUMBERS, LEADING)
    if kind in (OTHER, SHORT, LONG):
        if state in (OTHERS, LEADING):
            return OTHERS, False
        return {OTHER: OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE}[kind], True
    if kind == SPACE:
        return SPACES, state != SPACES
    return (LEADING if kind == LEAD else CLOSED), True


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every function that classes compose to (by state), the composition table, and slice starts by class and state.

    Classes 8 to 15 are those of a text's first character, which no open slice takes.
    """
    states = range(8)
    found = [tuple(_step(s, k)[0] for s in states) for k in states]
    found += [(_step(CLOSED, k)[0],) * 8 for k in states] + [tuple(states)]
    ids = {f: i for i, f in reversed(list(enumerate(found)))}
    for f in found:
        for g in found:
            both = tuple(g[s] for s in f)
            if both not in ids:
                ids[both] = len(found)
                found.append(both)
    table = [[ids[tuple(g[s] for s in f)] for g in found] for f in found]
    starts = [[_step(s, k)[1] for s in states] for k in states] + [[True] * 8] * 8
    flat_table = np.zeros((len(found), 32), np.uint8)
    flat_table[:, : len(found)] = table
    return np.array(found, np.uint8), flat_table.ravel(), np.array(starts, bool).ravel()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE of every code point.

    Python's own tables can be older than those of the tokenizer library, so the library is
    asked once: a pattern of one class keeps that class of a text that holds every character.
    """
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(chr(point) for point in range(sys.maxunicode + 1) if not 0xD800 <= point < 0xE000)
    single = {bytes([byte]): byte for byte in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        members = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        kept = bytes(members.encode_ordinary(every)).decode()
        kinds[np.frombuffer(kept.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def slice_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether a slice starts at each code point; `firsts` are the positions of the texts' first characters."""
    size = len(points)
    functions, table, starts = _functions()
    kinds = _classes()[points]
    first = np.zeros(size + 1, bool)
    first[firsts] = first[size] = True
    space = kinds == SPACE
    before_word = np.zeros(size, bool)
    before_word[:-1] = space[:-1] & ~space[1:] & ~first[1:-1]
    kinds[before_word] = np.where(points[before_word] == 0x20, LEAD, LONE)
    marks = np.flatnonzero(points == 0x27)
    ahead = np.append(points, [0, 0])
    one, two = ahead[marks + 1], ahead[np.minimum(marks + 2, size + 1)]
    inside = ~first[marks + 1]
    kinds[marks[inside & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[marks[inside & pairs & ~first[np.minimum(marks + 2, size)]]] = LONG
    kinds[first[:-1]] += 8

    # Blocks side by side: one step composes the next character of every block.
    width = 128
    count = -(-size // width)
    grid = np.full(count * width, 16, np.uint8)
    grid[:size] = kinds
    grid = grid.reshape(count, width).T.astype(np.intp)
    before = np.empty(grid.shape, np.uint8)
    total = np.full(count, 16, np.uint8)
    for k in range(width):
        before[k] = total
        total = table.take(grid[k] + (total.astype(np.intp) << 5))
    state, entry = CLOSED, np.empty(count, np.uint8)
    for k, function in enumerate(functions[total].tolist()):
        entry[k] = state
        state = function[state]
    states = functions.ravel().take((before.astype(np.intp) << 3) + entry)
    return starts.take((grid << 3) + states, mode="clip").T.ravel()[:size]


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: join the neighbouring pair of lowest rank, leftmost first, until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    # Parts as a linked list over byte positions, with a heap of the pairs that can be joined.
    size = len(word)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = after[at]
        if middle <= at or middle >= size or after[middle] != end:
            continue  # one of the two parts has been joined since
        after[at], after[middle] = end, -1
        if end < size:
            before[end] = at
            if (rank := ranks.get(word[at : after[end]])) is not None:
                heapq.heappush(heap, (rank, at, after[end]))
        if before[at] >= 0 and (rank := ranks.get(word[before[at] : end])) is not None:
            heapq.heappush(heap, (rank, before[at], end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : after[at]]])
        at = after[at]
    return ids


class PairTable:
    """Which two neighbouring ids join into which id, as sorted keys, for merging many slices at once."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array(sorted(found) + [NO_PAIR], np.int64)
        self.joined = np.array([found[k] for k in self.keys[:-1].tolist()] + [NO_PAIR], np.int64)
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair, NO_PAIR where the two do not join."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.joined[at], NO_PAIR)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of slices of nearly equal length: in each step every slice joins its best pair."""
        sizes = np.array([len(w) for w in words])
        width = sizes.max()
        columns = np.arange(width)
        parts = np.full((len(words), width + 1), -1, np.int64)
        parts[:, :width][columns < sizes[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        best = np.full((len(words), width), NO_PAIR)
        real = columns < sizes[:, None] - 1
        best[real] = self.join(parts[:, :-1][real], parts[:, 1:][real])
        done = np.empty_like(parts)
        rows = np.arange(len(words))
        while len(rows):
            at = best.argmin(1)
            here = np.arange(len(rows))
            rank = best[here, at]
            over = rank == NO_PAIR
            done[rows[over]] = parts[over]
            rows, parts, best, at, rank = (x[~over] for x in (rows, parts, best, at, rank))
            here = here[: len(rows)]
            # Drop the right part of the pair and close the gap.
            moved = np.minimum(columns + (columns > at[:, None]), width)
            parts[here, at] = rank
            parts[:, :width] = np.take_along_axis(parts, moved, 1)
            parts[:, width] = -1
            gap = np.minimum(columns + (columns >= at[:, None]), width - 1)
            best = np.take_along_axis(best, gap, 1)
            best[:, -1] = NO_PAIR
            for place in (at - 1, at):
                real = (place >= 0) & (parts[here, place + 1] >= 0)
                place = np.maximum(place, 0)
                pair = self.join(parts[here, place], parts[here, place + 1])
                best[here[real], place[real]] = pair[real]
        ends = np.cumsum((done >= 0).sum(1) * 4).tolist()
        packed = done[done >= 0].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class SliceIds(dict):
    """Packed ids (unsigned 32-bit, little-endian) of the distinct slices seen so far."""

    def __init__(self, ranks: dict[bytes, int], pairs: PairTable):
        super().__init__()
        self.ranks, self.pairs = ranks, pairs

    def __missing__(self, word: bytes) -> bytes:
        """Slices too long to keep."""
        ids = merge(word, self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, words: list[bytes]) -> None:
        """Merge the slices not seen before, those of similar length together."""
        if len(self) > CACHE_SLICES:
            self.clear()
        new = sorted((w for w in set(words).difference(self) if len(w) <= CACHE_BYTES), key=len)
        whole = [w for w in new if w in self.ranks]
        self.update((w, struct.pack("<I", self.ranks[w])) for w in whole)
        new = [w for w in new if w not in self.ranks]
        for first in range(0, len(new), 4096):
            some = new[first : first + 4096]
            self.update(zip(some, self.pairs.merge_all(some)))


def encode(data: np.ndarray, offsets: np.ndarray, cache: SliceIds) -> list[bytes]:
    """Packed ids of every text in a flat batch."""
    whole = data.tobytes()
    points = np.frombuffer(whole.decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte where each code point starts
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts = at[slice_starts(points, np.searchsorted(at, filled))] if len(points) else at
    bounds = [*starts.tolist(), len(whole)]
    words = [whole[a:b] for a, b in zip(bounds, bounds[1:])]
    cache.learn(words)
    ids = list(map(cache.__getitem__, words))
    per_text = np.searchsorted(starts, offsets).tolist()
    return [b"".join(ids[a:b]) for a, b in zip(per_text, per_text[1:])]


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and ends of every row's text.

    `ids` packs the token ids and `ends` the byte offset at which each token ends in the
    text, both as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PairTable(ranks)))
    sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = SliceIds(*shared.value)
        for batch in batches:
            for piece in pieces(batch):
                ids = encode(*flat(piece["text"]), cache)
                ends = [np.cumsum(sizes[np.frombuffer(x, "<u4")]).astype("<u4").tobytes() for x in ids]
                columns = [piece["doc_id"], pa.array(ids, pa.binary()), pa.array(ends, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "ends"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, ids binary, ends binary")


def decode(ids: np.ndarray, ends: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> bytes:
    """The text of a run of tokens: each token's bytes put where its offset says.

    `tokens` holds the bytes of all tokens end to end, `starts` where each id's bytes begin.
    """
    if not len(ids):
        return b""
    ends = ends.astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    return tokens[np.arange(ends[-1]) + np.repeat(starts[ids] - ends + sizes, sizes)].tobytes()


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and the decoded bytes (`decoded`) of every row of `encode_texts`."""
    tokens = np.frombuffer(b"".join(ranks), np.uint8)
    starts = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    sizes = [len(token) for token in ranks]
    starts[list(ranks.values())] = np.cumsum([0, *sizes])[:-1]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "ids"):
                texts = [
                    decode(np.frombuffer(i.as_buffer(), "<u4"), np.frombuffer(e.as_buffer(), "<u4"), tokens, starts)
                    for i, e in zip(piece["ids"], piece["ends"])
                ]
                columns = [piece["doc_id"], piece["ids"], pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids", "ends")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"doc_id {kind}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and return counts and digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the packed ids), decoded_sha256 (of the decoded
    bytes). The rank file is read from `tokenizer_dir`, by default the folder in TOKENIZER_DIR.
    """
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = decode_ids(encode_texts(read_table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
