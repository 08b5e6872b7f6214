"""Training jobs on small problems with a known answer."""

import numpy as np
from pyspark.sql import functions as F

from kelpie.operators import models, networks


def test_batches_cover_the_table_once_an_epoch(spark):
    for count in (1, 2, 100, 997):
        rows = spark.range(count).select(*[networks.shuffled_place("id", count, epoch, 3).alias(f"e{epoch}") for epoch in (1, 2)])
        first, second = zip(*rows.collect())
        assert sorted(first) == sorted(second) == list(range(count)) and (count < 3 or first != second)


def test_mini_batches_do_not_depend_on_the_layout(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(300, 2))
    rows = [(i, float(a), float(b), int(a > b)) for i, (a, b) in enumerate(x)]
    table = spark.createDataFrame(rows, "k long, a double, b double, y int")

    def fit(df, **options):
        return networks.fit_mini_batch(df, "k", ["a", "b"], "y", [2, 8, 2], "log_softmax", "nll", 0.02, 4, 32, 5, **options)

    one, two = fit(table.repartition(1)), fit(table.orderBy(F.desc("k")).repartition(6))
    assert [loss for _, loss in one] == [loss for _, loss in two] and one[-1][1] < 0.4 < one[0][1]
    assert all((a == b).all() for a, b in zip(one[-1][0].params(), two[-1][0].params()))
    # Without dropout, tasks that hand on the weights take the same steps as one task
    parts = fit(table, task_rows=64)
    assert all(np.allclose(a, b) for a, b in zip(one[-1][0].params(), parts[-1][0].params()))


def test_dropout_does_not_depend_on_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(networks, "DRAW_ROWS", 64)
    table = spark.range(300).selectExpr("id k", "double(id % 7) a", "int(id % 7 > 3) y")
    small, large = (networks.fit_mini_batch(table, "k", ["a"], "y", [1, 8, 2], "log_softmax", "nll", 0.02, 2, 32, 5,
                                            dropout=0.2, task_rows=rows) for rows in (64, 256))
    assert np.allclose([loss for _, loss in small], [loss for _, loss in large])


def test_full_batch_steps_run_over_even_parts(spark):
    parts = networks._spread(spark.range(8000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == spark.sparkContext.defaultParallelism and max(r["count"] for r in parts) <= 8000 // len(parts) + 1


def test_q_steps_follow_the_target_network(spark):
    draw = np.random.default_rng(2)
    s, t = draw.normal(size=(2, 50, 3))
    a, r, d = draw.integers(0, 2, 50), draw.normal(size=50), draw.random(50) < 0.2
    rows = [(x.tolist(), float(i), float(v), y.tolist(), bool(e)) for x, i, v, y, e in zip(s, a, r, t, d)]
    log = spark.createDataFrame(rows, "state array<double>, action double, reward double, next_state array<double>, done boolean")
    _, history = networks.fit_q(log, 3, 2, (4,), 0.9, 0.01, 3, 2, 7)
    net = networks.Network.init([3, 4, 2], "linear", 7)
    steps, at = networks.Adam(net.params(), 0.01), np.arange(50)
    for i, loss, synced in history:
        if i in (1, 3):
            aim = r + 0.9 * ~d * net.forward(t)[0].max(axis=1)
        out, acts, masks = net.forward(s)
        error = np.zeros_like(out)
        error[at, a] = out[at, a] - aim
        assert np.isclose(loss, (error ** 2).sum() / 100) and synced == (i == 2)
        net.set_params(steps.step(net.params(), [g / 50 for g in net.backward(acts, masks, error)]))
    blocks = networks.q_targets(log.coalesce(1), net, 0.9).collect()
    assert np.allclose(np.frombuffer(blocks[0].block).reshape(50, 5)[:, -1], r + 0.9 * ~d * net.forward(t)[0].max(axis=1))


def test_elites_close_in_on_the_optimum(spark):
    draw = np.random.default_rng(1)
    rows = [(g, i, float(v), -abs(float(v) - best)) for g, best in ((1, 3.0), (2, -1.0)) for i, v in enumerate(draw.normal(0, 2, 3000))]
    rows += [(3, 1, 5.0, 1.0), (4, 1, None, 1.0), (1, 9999, 7.0, None)]
    table = spark.createDataFrame(rows, "run long, trial long, value double, score double")
    found = {r.run: r for r in models.elite_refit(table, "run", "trial", "score", "value").collect()}
    assert set(found) == {1, 2, 3} and all(r.converged and r.variance <= 0.01 and r.steps <= 20 for r in found.values())
    assert abs(found[1].mean - 3) < 0.2 and abs(found[2].mean + 1) < 0.2 and found[3].mean == 5


def test_a_wave_is_found(spark):
    x = np.linspace(-3, 3, 200)
    table = spark.createDataFrame([(float(v), float(0.6 * np.sin(v) - 0.3 * np.cos(v))) for v in x] + [(float("nan"), 1.0)], "x double, y double")
    (a, b), errors = models.fit_wave(table, F.col("x") > -2)
    assert abs(a - 0.6) < 1e-3 and abs(b + 0.3) < 1e-3 and len(errors) == 100 and errors[-1] < 1e-6 < errors[0]
    (a, b), _ = models.fit_wave(table.withColumn("y", 3 * F.col("y")), F.lit(True))
    assert abs(a * a + b * b - 1) < 1e-9
