"""The whole corpus pipeline on small tables with odd rows, and on empty ones."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from clickledger.llm import byte_pairs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, leaf int"
LABELS = "doc_id long, quality int, toxic int"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "és"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def write(spark, folder, documents, labels) -> str:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_odd_rows_pass_through_all_stages(spark, tmp_path):
    # Made up for the test: prose, symbols as bad texts, copies, a password, nulls, and columns named like results.
    key = "password = 0123456789abcdef0123"
    texts = [prose(i) if i % 3 else " ".join("#$%*"[k % 4] * 5 for k in range(80)) for i in range(150)]
    texts += [prose(1) + " more", prose(2), prose(500) + " " + key, None, "", "word", prose(501, 20_000)]
    rows = [(i, t, [None, "en", "de"][i % 3], f"src{i % 4}" if i % 5 else None, None, "x", 1) for i, t in enumerate(texts)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(150)] + [(None, 1, 0), (3, None, None)]
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, write(spark, tmp_path, [*rows, rows[4]], labels)).collect()}
    assert encoded and not {150, 151} & set(encoded)
    bad = {i for i in range(0, 150, 3)}
    assert len(bad & set(encoded)) < 5 and len(set(encoded) - bad) > 50
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    tokens = {rank: token for token, rank in ranks.items()}
    for i, r in encoded.items():
        text = b"".join(tokens[t] for t in np.frombuffer(r.ids, "<u4").tolist()).decode()
        assert text == texts[i].replace(key, "[secret]") and r.n_tokens == len(r.ids) // 4


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).isEmpty()
