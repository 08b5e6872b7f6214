"""Network gradients against finite differences, and Spark-summed gradients
against a single-process computation."""

import numpy as np
import pytest

from kelpie.operators.networks import Network, gradient_sums


@pytest.mark.parametrize("head,loss,out", [("linear", "mse", 1), ("sigmoid", "mse", 1), ("log_softmax", "nll", 3)])
def test_gradients_match_finite_differences(head, loss, out):
    rng = np.random.default_rng(0)
    net = Network.init([4, 5, 3, out], head, seed=1)
    x = rng.normal(size=(7, 4))
    y = rng.integers(0, out, size=7).astype(float) if loss == "nll" else rng.normal(size=7)
    _, grads = net.loss_and_grads(x, y, loss)
    params = net.params()
    eps = 1e-6
    for pi, p in enumerate(params):
        for k, idx in enumerate(np.ndindex(p.shape)):
            if k == 3:
                break
            orig = p[idx]
            p[idx] = orig + eps
            up, _ = net.loss_and_grads(x, y, loss)
            p[idx] = orig - eps
            down, _ = net.loss_and_grads(x, y, loss)
            p[idx] = orig
            assert (up - down) / (2 * eps) == pytest.approx(grads[pi][idx], rel=1e-4, abs=1e-6)


def test_spark_gradient_sums_equal_local(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(c)) for a, b, c in rng.normal(size=(50, 3))]
    df = spark.createDataFrame(rows, "f1 double, f2 double, y double").repartition(5)
    net = Network.init([2, 4, 1], "linear", seed=2)
    total, grads, n = gradient_sums(df, net, ["f1", "f2"], "y", "mse")
    x = np.array([[r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    local_total, local_grads = net.loss_and_grads(x, y, "mse", mean=False)
    assert n == 50 and total == pytest.approx(local_total)
    for a, b in zip(grads, local_grads):
        assert np.allclose(a, b)
