"""Group spelling variants: words one edit apart, found in a trie of letter counts.

Words whose letters are counted group by group (all letters of a group look alike to the trie)
form a trie: its first level holds the count of the first group, the next level that of the
second, and so on. One edit changes a count by one where a letter is lost, and another by one
where a letter is won. So a search for the near words of a word follows the word's own counts
and may once take a branch with one letter less, and once after that a branch with one more.
Losing before winning is enough: of two near words, one search finds the other, and only one.

1. The upper levels are walked with Spark: every word is an entry of the branch that its first
   counts name, and asks all branches that its budget reaches. The number of these levels grows
   with the logarithm of the vocabulary; entries of a branch with more than 32768 words are
   dealt to several tasks, each of which all of its questions meet.
2. Each task lays its entries out as a trie and walks it depth first, all questions together.
   Words of the same leaf are compared letter by letter.
3. A word's form is its most frequent near word, if that is at least ten times as frequent.
   Forms are followed to the last by doubling: each step joins roots with roots.

Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), of which A-Z are lower-cased. Null
and empty texts have none. Repeated rows count each time. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.arrays import flat
from clickledger.llm.storage import written
from clickledger.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Least code points and occurrences of a word.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent a word's form must be.
FACTOR = 10
#: Entries of a branch that one task holds.
BRANCH_WORDS = 1 << 15
#: Pairs of questions and entries below which a trie node is not divided: comparing them costs less.
LEAF_PAIRS = 1 << 11
#: Pairs of words that are compared at a time.
PAIRS = 1 << 20

# A group holds the letters whose code points are equal modulo 32: one basic letter and a few
# accented ones. Frequent letters come first, since they divide the words most evenly.
GROUPS = 32
ORDER = [ord(c) % GROUPS for c in "eainrtoslumdcphgbkvfzwyjxq"]
ORDER += [g for g in range(GROUPS) if g not in ORDER]


def letter_runs(text: Column, least: int = LEAST_LETTERS) -> Column:
    """All maximal runs of at least that many letters, with A-Z lower-cased."""
    runs = F.regexp_extract_all(text, F.lit("([A-Za-z\\u00C0-\\u00FF]{%d,})" % least))
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, SMALL))


def count_words(words: DataFrame) -> DataFrame:
    """word and n of every word (column `word`) that is long and frequent enough."""
    counted = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def _group_count(group: int) -> Column:
    letters = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
    return F.char_length("word") - F.char_length(F.translate("word", "".join(chr(x) for x in letters if x % GROUPS == group), ""))


def _integers(values: list[int] | list[Column]) -> Column:
    return F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values]).cast("array<int>")


def branches(words: DataFrame, depth: int) -> DataFrame:
    """Entries and questions by branch of the trie's first `depth` levels.

    Columns: branch, block, word, n and spent; spent is null for an entry, else what a question
    has used of its budget: 0 nothing, 1 the loss, 2 the loss and the win.
    """
    moves = [([0] * depth, 0)]
    for i in range(depth):
        less = [-(k == i) for k in range(depth)]
        moves.append((less, 1))
        moves += [([*less[:j], 1, *less[j + 1 :]], 2) for j in range(i + 1, depth)]
    moves = F.array(*[F.struct(_integers(change).alias("change"), F.lit(spent).alias("spent")) for change, spent in moves])
    name = lambda counts: F.concat_ws(",", counts.cast("array<string>"))
    words = words.withColumn("own", _integers([_group_count(group) for group in ORDER[:depth]]))
    entries = words.select(name(F.col("own")).alias("branch"), "word", "n")
    sizes = entries.groupBy("branch").agg(F.ceil(F.count("*") / BRANCH_WORDS).cast("int").alias("blocks"))
    asked = words.select("word", "n", "own", F.explode(moves).alias("move"))
    reached = F.zip_with("own", "move.change", lambda count, change: count + change)
    asked = asked.select(name(reached).alias("branch"), "word", "n", "move.spent").join(sizes, "branch")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = entries.join(sizes, "branch").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    columns = ["branch", "block", "word", "n", "spent"]
    both = placed.withColumn("spent", F.lit(None).cast("int")).select(columns).union(asked.select(columns))
    # Else a branch's blocks would stay together in the task that the join with its size put them in.
    return both.repartition("branch", "block")


class Words:
    """Words as code points end to end, and their letter counts, one row for each level of the trie."""

    def __init__(self, words: pa.ChunkedArray):
        words = words.combine_chunks()
        self.sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(flat(words)[0].tobytes().decode().encode("latin-1"), np.uint8)
        cells = np.repeat(np.arange(len(words)), self.sizes) + (self.letters % GROUPS).astype(np.int64) * len(words)
        self.counts = np.bincount(cells, minlength=len(words) * GROUPS).reshape(GROUPS, -1)[ORDER].astype(np.int32)
        # Of the first letters and the last ones, one edit leaves at least one side as it was.
        head, tail = LEAST_LETTERS // 2, LEAST_LETTERS - LEAST_LETTERS // 2
        self.head = self._packed(self.starts, head)
        self.tail = self._packed(self.starts + self.sizes - tail, tail)

    def _packed(self, first: np.ndarray, size: int) -> np.ndarray:
        packed = np.zeros(len(first), np.uint32)
        for k in range(size):
            packed = packed << np.uint32(8) | self.letters[first + k]
        return packed


def walk(entries: np.ndarray, asked: np.ndarray, spent: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (question, entry) that meet in a leaf within the budget.

    Both arrays hold letter counts by level, with the entries in ascending order, so that a node of
    the trie is a range of them. All questions that reach a node go on to its children together.
    """
    nodes = [(level, 0, entries.shape[1], np.arange(asked.shape[1], dtype=np.int32), spent)]
    while nodes:
        level, first, end, who, used = nodes.pop()
        if level == GROUPS or len(who) * (end - first) <= LEAF_PAIRS:
            some = max(1, PAIRS // (end - first))
            for k in range(0, len(who), some):
                yield np.repeat(who[k : k + some], end - first), np.tile(np.arange(first, end), len(who[k : k + some]))
            continue
        column = entries[level, first:end]
        wanted = asked[level].take(who)
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), end - first]
        for a, b in zip(cuts, cuts[1:]):
            change = column[a] - wanted
            open_ = (change == 0) | ((change == -1) & (used == 0)) | ((change == 1) & (used == 1))
            if open_.any():
                nodes.append((level + 1, first + a, first + b, who[open_], used[open_] + (change[open_] != 0)))


def one_edit(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether words b[j], as long as a[i] or one letter shorter, are one edit away from them."""
    size = b.sizes[j]
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    other = b.letters[np.repeat(b.starts[j], size) + at]
    front = a.letters[np.repeat(a.starts[i], size) + at] != other
    back = a.letters[np.repeat(a.starts[i] + a.sizes[i] - size, size) + at] != other
    # Letters before the first difference from the front, and after the last one from the back.
    before = np.minimum.reduceat(np.where(front, at, len(at)), ends - size)
    after = size - 1 - np.maximum.reduceat(np.where(back, at, -1), ends - size)
    same = np.minimum(before, size) + after
    return (same >= a.sizes[i] - 1) & ((before < size) | (size < a.sizes[i]))


def search(entries: Words, questions: Words, spent: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (question, entry) of words one edit apart; the first `level` counts are known to be within the budget."""
    order = np.lexsort(entries.counts[::-1])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    waiting, size = [], 0

    def compare() -> None:
        i, j = (np.concatenate(x) for x in zip(*waiting))
        j = order[j]
        likely = (questions.head[i] == entries.head[j]) | (questions.tail[i] == entries.tail[j])
        likely &= (questions.sizes[i] - entries.sizes[j]).astype(np.uint64) <= 1
        i, j = i[likely], j[likely]
        near = one_edit(questions, i, entries, j)
        i, j = i[near], j[near]
        # A leaf divides no further, so words that win a letter before they lose one are still here.
        change = entries.counts[:, j] - questions.counts[:, i]
        first = np.take_along_axis(change, (change != 0).argmax(0)[None], 0)[0]
        found.append((i[first <= 0], j[first <= 0]))

    for pair in walk(entries.counts[:, order], questions.counts, spent, level):
        waiting.append(pair)
        size += len(pair[0])
        if size >= PAIRS:
            compare()
            waiting, size = [], 0
    if waiting:
        compare()
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for every two words one edit apart, both ways; `words` holds word and n."""
    size = words.count()
    depth = min(GROUPS, max(0, math.ceil(math.log2(max(size, 1) / BRANCH_WORDS))))

    def matched(group: pa.Table) -> pa.Table:
        asks = pc.is_valid(group["spent"])
        known, asking = group.filter(pc.invert(asks)), group.filter(asks)
        entries, questions = Words(known["word"]), Words(asking["word"])
        i, j = search(entries, questions, asking["spent"].to_numpy().astype(np.int8), depth)
        # Words of equal letter counts have asked each other; others are told here.
        told = pa.array((entries.counts[:, j] != questions.counts[:, i]).any(0))
        one, other = asking.take(i), known.take(j)
        pairs = [(one, other), (other.filter(told), one.filter(told))]
        return pa.concat_tables(pa.table({"word": a["word"], "near": b["word"], "near_n": b["n"]}) for a, b in pairs)

    return branches(words, depth).groupBy("branch", "block").applyInArrow(matched, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """word and root of every row of `forms` (word, form), where forms lead on to a word without one."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = written(longer, "spelling")
        if longer.where("next IS NOT NULL").isEmpty():
            return roots
        roots = longer.drop("next")


def spelling_forms(words: DataFrame) -> DataFrame:
    """Add n_near, form, form_n and root to a table of distinct words and their counts (word, n)."""
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = -F.col("best.less") >= FACTOR * F.col("n")
    rows = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("best.near")).alias("form"), F.when(known, -F.col("best.less")).alias("form_n"),
    ), "spelling")
    roots = follow(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def drop_letters(docs: DataFrame, share: int = 31) -> DataFrame:
    """The words of all texts, one letter missing where the checksum of document and word is divisible by `share`."""
    words = docs.select("doc_id", F.explode(letter_runs(F.col("text"))).alias("word"))
    key = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")))
    at = (key % F.char_length("word")).cast("int")
    cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    return words.select(F.when(key % share == 0, cut).otherwise(F.col("word")).alias("word"))


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, in which some occurrences lost a letter.

    Columns: word, form, root, n, n_near and form_n; see `spelling_forms`.
    """
    words = written(count_words(drop_letters(read_table(spark, base_dir, "documents"))), "words")
    return spelling_forms(words).select("word", "form", "root", "n", "n_near", "form_n")
