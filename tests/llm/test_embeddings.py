"""Embedding links against brute force over made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np

from clickledger.llm.embedding_links import link_embeddings


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.12).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, vectors[0], 0), (202, vectors[0], None), (203, None, 0), (204, [0.0] * 16, 0),
             (205, [float("nan")] * 16, 0), (206, [None, *vectors[0][1:]], 0), (207, [float("inf")] * 16, 0)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    valid = [r for r in rows if r[0] < 202]
    unit = np.array([r[1] for r in valid])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in valid])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert len(got) == len(rows)
    assert sum(got[r[0]].n_links for r in valid) >= 0.98 * near.sum()
    assert all(got[r[0]].n_links <= n for r, n in zip(valid, near.sum(1)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(202, 208))
    assert got[201].component_id == got[0].component_id == 0 and not got[201].kept


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

