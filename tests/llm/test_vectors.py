"""Vector links against the full matrix of cosines."""

import numpy as np

from rentlake.llm.vectors import near_duplicate_vectors


def test_links_and_components(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size, noise in [(700, 0.02), (40, 0.25), (1, 0)] + [(3, 0.2)] * 40:
        base = rng.standard_normal(32)
        rows += [(base + noise * rng.standard_normal(32)).tolist() for _ in range(size)]
    rows += [rows[5]] * 4 + [[2 * x for x in rows[5]]]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31]
    ids = rng.permutation(len(rows)).tolist()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame([*zip(ids, rows), *zip(range(-9, 0), odd)], "vec_id long, embedding array<double>")).collect()}
    links = np.array([found[i].n_links for i in ids])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.99 * (near.sum() - len(rows))
    label = np.array(ids)
    for _ in range(50):
        label = np.array([label[n].min() for n in near])
    assert np.mean([found[i].component_id == c for i, c in zip(ids, label)]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all((found[i].n_links, found[i].kept) == (0, True) for i in range(-9, -3))


def test_vectors_of_several_lengths(spark):
    rows = [(10 * size + i, [1.0 + i / 100] + [float(k) for k in range(1, size)]) for size in (3, 5, 8) for i in range(3)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (2, i // 10 * 10) for i, _ in rows}
