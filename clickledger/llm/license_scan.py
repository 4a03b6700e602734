"""License scan: ordered signature rules behind a keyword prefilter.

Texts are read as lower-case words: only A-Z change case, and every ASCII character that is no
letter or digit separates words. A rule runs only on texts that hold its keyword. Detections
are taken by priority; one that lies inside an accepted detection, or around it, is dropped, so
"gpl-3.0" hides "gpl-any" and "some-license" for the same statement. Three plain phrases are counted on their
own and always keep their label.

A null or empty text has no words, no labels and score 0. Repeated rows get equal results,
an empty table an empty one. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.arrays import LOWER, flat, pieces, word_bounds
from clickledger.llm.license_rules import SECTIONS
from clickledger.sources.tables import read_table

#: Phrases that are counted wherever their words follow one another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Lower case, with every separator as a space.
WORDS = np.where((LOWER >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((LOWER >= 48) & (LOWER <= 57)), LOWER, 32)
WORDS = WORDS.astype(np.uint8)


@lru_cache(maxsize=1)
def rules() -> tuple[dict[bytes, list[tuple[int, str, float, re.Pattern]]], list[tuple[str, re.Pattern]]]:
    """Signature rules (priority, label, confidence, pattern) by keyword, and the counted phrases."""
    found: dict[bytes, list[tuple[int, str, float, re.Pattern]]] = {}
    priority = 0
    for section, confidence in SECTIONS:
        for line in section.strip().splitlines():
            label, keyword, pattern = line.split(None, 2)
            rule = re.compile(f" (?:{pattern})(?= )".encode())
            found.setdefault(keyword.encode(), []).append((priority, label, confidence, rule))
            priority += 1
    return found, [(label, re.compile(f" {phrase}(?= )".encode())) for phrase, label in PHRASES.items()]


def detect(words: bytes) -> tuple[list[tuple[str, int, int, float]], list[tuple[str, int]]]:
    """Accepted detections (label, start, end, confidence) and phrase places (label, start) in spaced words."""
    by_keyword, phrases = rules()
    some = [rule for keyword, found in by_keyword.items() if keyword in words for rule in found]
    kept: list[tuple[str, int, int, float]] = []
    # No accepted interval lies inside another, so both their starts and their ends ascend, and
    # only the neighbours of a detection can contain it or lie in it.
    starts: list[int] = []
    ends: list[int] = []
    for _, label, confidence, rule in sorted(some, key=itemgetter(0)):
        new = []
        for m in rule.finditer(words):
            start, end = m.span()
            before, after = bisect_right(starts, start) - 1, bisect_left(starts, start)
            # Both describe one statement, and the earlier rule names it best.
            if not (before >= 0 and ends[before] >= end or after < len(ends) and ends[after] <= end):
                new.append((start, end))
        kept += [(label, start, end, confidence) for start, end in new]
        starts, ends = sorted(starts + [a for a, _ in new]), sorted(ends + [b for _, b in new])
    return kept, [(label, m.start()) for label, phrase in phrases for m in phrase.finditer(words)]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every row's whole text.

    Columns: doc_id, n_words, n_base (places of the counted phrases), first_word and last_word
    (of those places, counted from 0, else null), base_labels, labels (both sorted and joined
    by commas) and score, the confidence that the text states a license or a right.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = list(rules()[0])
        for batch in batches:
            for piece in pieces(batch):
                data, offsets = flat(piece["text"])
                data = WORDS[data]
                n_words = np.diff(word_bounds(data, offsets)[2])
                whole, rows = data.tobytes(), []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    text = whole[a:b]
                    if not any(k in text for k in keywords):
                        rows.append((0, None, None, "", "", 0.0))
                        continue
                    words = b" " + b" ".join(text.split()) + b" "
                    kept, places = detect(words)
                    first = last = None
                    if places:
                        first = words.count(b" ", 0, min(at for _, at in places))
                        last = words.count(b" ", 0, max(at for _, at in places))
                    base = {label for label, _ in places}
                    labels = base | {label for label, *_ in kept}
                    doubt = np.prod([1 - confidence for *_, confidence in kept] + [0.5] * bool(base))
                    score = 1 - float(doubt) if labels else 0.0
                    rows.append((len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(n_words), *columns], names=names)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scanned,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of all documents; see `scan_licenses`."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
