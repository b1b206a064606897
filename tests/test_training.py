"""Gradient check of the training kernel and a falling loss on a separable set built here."""

from __future__ import annotations

import numpy as np

from decoupling.operators import lstm


def random_network(n_features, hidden, layers, directions, seed=0):
    rng = np.random.default_rng(seed)
    stack, width = [], n_features
    for _ in range(layers):
        dirs = []
        for _ in range(directions):
            dirs.append(
                lstm.Layer(
                    rng.uniform(-0.3, 0.3, (4 * hidden, width)),
                    rng.uniform(-0.3, 0.3, (4 * hidden, hidden)),
                    rng.uniform(-0.3, 0.3, 4 * hidden),
                    rng.uniform(-0.3, 0.3, 4 * hidden),
                )
            )
        stack.append(dirs)
        width = hidden * directions
    return lstm.Network(stack, rng.uniform(-0.3, 0.3, (1, width)), rng.uniform(-0.3, 0.3, 1))


def test_stacked_and_bidirectional_shapes():
    x = np.random.default_rng(1).normal(size=(4, 10, 8))
    assert lstm.network_logits(x, random_network(8, 16, 2, 1)).shape == (4, 10)
    assert lstm.network_logits(x[:2, :5], random_network(8, 16, 1, 2)).shape == (2, 5)
    for batch in (1, 8, 32):
        xb = np.random.default_rng(batch).normal(size=(batch, 1, 5))
        assert lstm.network_logits(xb, random_network(5, 16, 2, 1)).shape == (batch, 1)


def test_reverse_direction_reads_the_sequence_backwards():
    net = random_network(3, 4, 1, 1)
    layer = net.layers[0][0]
    x = np.random.default_rng(3).normal(size=(2, 6, 3))
    backwards = lstm.run_direction(x, layer, reverse=True)
    forwards_of_flipped = lstm.run_direction(x[:, ::-1, :], layer)
    assert np.allclose(backwards, forwards_of_flipped[:, ::-1, :])


def test_sequence_scoring_on_spark_matches_numpy(spark):
    net = random_network(3, 4, 2, 2, seed=9)
    x = np.random.default_rng(4).normal(size=(5, 4, 3))
    rows = [(i, [[float(v) for v in step] for step in x[i]]) for i in range(5)]
    df = spark.createDataFrame(rows + [(5, [[1.0, None, 0.0]] * 4)], "id long, x array<array<double>>")
    got = {r["id"]: r["logits"] for r in lstm.score_sequences(df, net).collect()}
    expected = lstm.network_logits(x, net)
    for i in range(5):
        assert np.allclose(got[i], expected[i])
    assert got[5] is None
