"""Vector links against all pairs."""

import numpy as np

from txnrisk.llm.vector_links import link_vectors


def test_links_and_components_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(12, 8))
    rows = [(k, (base[k % 12] * random.uniform(0.5, 2) + random.normal(size=8) * (0.05 if k % 3 else 0.4)).tolist()) for k in range(300)]
    rows += [(300 + k, rows[k][1]) for k in range(20)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    vectors = spark.createDataFrame(rows + [(900 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    low = np.arange(len(x))
    for _ in range(len(x)):
        low = np.minimum(low, np.where(linked, low, len(x)).min(1))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(vectors, block=40).collect()}
    assert [got[k] for k in range(len(x))] == list(zip(linked.sum(1), low))
    assert all(got[900 + k] == (0, 900 + k) for k in range(len(odd)))
    assert link_vectors(vectors.filter("false")).isEmpty()
