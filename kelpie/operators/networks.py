"""Small fully connected networks trained over Spark partitions.

Rows never leave the executors.  Each training job runs ``mapInArrow`` over
the cached feature table: a task turns its Arrow batches into NumPy arrays,
computes losses and gradients and returns a handful of numbers; Spark brings
only those, and the weights, to the driver.

* Full-batch training sums per-partition gradients each step, which equals
  a single-machine full-batch step exactly.
* Mini-batch training takes its steps in order over the shuffled table, in
  tasks of bounded size that hand on the weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Network:
    """Weights of a ReLU network with a linear, sigmoid or log-softmax head."""
    sizes: list[int]
    head: str = "linear"
    weights: list[np.ndarray] = field(default_factory=list)
    biases: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def init(cls, sizes: Sequence[int], head: str, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        ws, bs = [], []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            bound = 1.0 / math.sqrt(fan_in)
            ws.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
            bs.append(rng.uniform(-bound, bound, size=fan_out))
        return cls(list(sizes), head, ws, bs)

    def params(self) -> list[np.ndarray]:
        return self.weights + self.biases

    def set_params(self, flat: list[np.ndarray]) -> None:
        k = len(flat) // 2
        self.weights, self.biases = list(flat[:k]), list(flat[k:])

    def forward(self, x: np.ndarray, dropout: Dropout | None = None):
        """Outputs and the cached activations needed by ``backward``."""
        acts, masks = [x], []
        h = x
        last = len(self.weights) - 1
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            z = h @ w
            z += b
            if i < last:
                h = np.maximum(z, 0.0, out=z)
                masks.append(dropout.mask(h.shape) if dropout else None)
                if dropout:
                    h *= masks[-1]
                acts.append(h)
            else:
                out = z
        if self.head == "sigmoid":
            out = 1.0 / (1.0 + np.exp(-out))
        elif self.head == "log_softmax":
            m = out.max(axis=1, keepdims=True)
            out = out - m - np.log(np.exp(out - m).sum(axis=1, keepdims=True))
        return out, acts, masks

    def loss_and_grads(self, x: np.ndarray, y: np.ndarray, loss: str, dropout: Dropout | None = None,
                       mean: bool = True):
        """Loss and gradients; summed over rows unless ``mean``."""
        out, acts, masks = self.forward(x, dropout)
        n = x.shape[0]
        if loss == "mse":
            pred = out[:, 0]
            err = pred - y
            total = float((err ** 2).sum())
            d_out = 2.0 * err
            if self.head == "sigmoid":
                d_out = d_out * pred * (1.0 - pred)
            d_out = d_out[:, None]
        elif loss == "nll":
            idx = y.astype(np.int64)
            total = float(-out[np.arange(n), idx].sum())
            probs = np.exp(out)
            d_out = probs
            d_out[np.arange(n), idx] -= 1.0
        else:
            raise ValueError(loss)
        if mean:
            total /= max(n, 1)
            d_out = d_out / max(n, 1)
        return total, self.backward(acts, masks, d_out)

    def backward(self, acts, masks, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of all weights and biases given the output gradient."""
        gws, gbs = [None] * len(self.weights), [None] * len(self.biases)
        delta = d_out
        for i in range(len(self.weights) - 1, -1, -1):
            gws[i] = acts[i].T @ delta
            gbs[i] = delta.sum(axis=0)
            if i > 0:
                delta = delta @ self.weights[i].T
                if masks[i - 1] is not None:
                    delta *= masks[i - 1]
                delta *= acts[i] > 0
        return gws + gbs


class Dropout:
    """Seeded masks that drop a share of the activations and scale up the rest.
    A thread draws them ahead of their use."""

    def __init__(self, share: float, seed: Sequence[int], ahead: ThreadPoolExecutor, size: int = 1 << 20):
        self.share, self.size, self.ahead = share, size, ahead
        self.rng, self.left = np.random.default_rng(seed), np.zeros(0)
        self.later = ahead.submit(self._draw)

    def _draw(self) -> np.ndarray:
        return (self.rng.random(self.size) >= self.share) / (1.0 - self.share)

    def mask(self, shape: tuple[int, ...]) -> np.ndarray:
        size = math.prod(shape)
        while len(self.left) < size:
            self.left = np.concatenate([self.left, self.later.result()])
            self.later = self.ahead.submit(self._draw)
        drawn, self.left = self.left[:size], self.left[size:]
        return drawn.reshape(shape)


class Adam:
    """Adaptive-moment steps (default betas 0.9 and 0.999).  Each step also
    shrinks the parameters by the share ``lr * decay``."""

    def __init__(self, params: list[np.ndarray], lr: float, b1: float = 0.9, b2: float = 0.999,
                 eps: float = 1e-8, decay: float = 0.0):
        self.lr, self.b1, self.b2, self.eps, self.decay = lr, b1, b2, eps, decay
        self.m = [np.zeros_like(p) for p in params]
        self.v = [np.zeros_like(p) for p in params]
        self.t = 0

    def step(self, params: list[np.ndarray], grads: list[np.ndarray]) -> list[np.ndarray]:
        self.t += 1
        out = []
        for i, (p, g) in enumerate(zip(params, grads)):
            part = (1 - self.b1) * g
            self.m[i] *= self.b1
            self.m[i] += part
            np.multiply(g, 1 - self.b2, out=part)
            part *= g
            self.v[i] *= self.b2
            self.v[i] += part
            np.divide(self.v[i], 1 - self.b2 ** self.t, out=part)
            np.sqrt(part, out=part)
            part += self.eps
            move = self.m[i] / (1 - self.b1 ** self.t)
            move *= self.lr
            move /= part
            np.multiply(p, 1 - self.lr * self.decay, out=part)
            part -= move
            out.append(part)
        return out


class Nesterov:
    """Steps with momentum whose gradients are taken where the momentum leads."""

    def __init__(self, params: list[np.ndarray], lr: float, momentum: float = 0.9):
        self.lr, self.momentum = lr, momentum
        self.speed = [np.zeros_like(p) for p in params]

    def step(self, params: list[np.ndarray], grads: list[np.ndarray]) -> list[np.ndarray]:
        self.speed = [self.momentum * v - self.lr * g for v, g in zip(self.speed, grads)]
        return [p + self.momentum * v - self.lr * g for p, v, g in zip(params, self.speed, grads)]


def _batch_arrays(batch: pa.RecordBatch, features: Sequence[str], label: str):
    x = np.column_stack([np.nan_to_num(batch.column(f).to_numpy(zero_copy_only=False).astype(np.float64))
                         for f in features]) if features else np.zeros((batch.num_rows, 0))
    y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64)
    return x, y


_VEC_SCHEMA = "k long, v double"
PART_ROWS, PIECE_ROWS, DRAW_ROWS = 1 << 20, 1 << 10, 1 << 16


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(a) for a in arrays]) if arrays else np.zeros(0)


def _unflatten(vec: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(vec[pos:pos + a.size].reshape(a.shape))
        pos += a.size
    return out


def _emit(vec: np.ndarray) -> pa.RecordBatch:
    """One task's vector as (index, value) rows."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(vec), dtype=np.int64)), pa.array(vec)],
                                      names=["k", "v"])


def _sum_vectors(emitted: DataFrame, size: int) -> np.ndarray:
    """Element-wise sum of every task's vector, done by Spark: partial sums
    on the map side, one shuffle, and a single vector to the driver however
    many tasks ran."""
    out = np.zeros(size)
    for r in emitted.groupBy("k").agg(F.sum("v").alias("v")).collect():
        out[r["k"]] = r["v"]
    return out


def _spread(df: DataFrame) -> DataFrame:
    """The table cached in even parts, at least one for each core: every step
    over it takes as long as its largest part."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // PART_ROWS))
    return df.repartition(parts).persist()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that a layer's activations fit the processor's cache."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(at, PIECE_ROWS)


def gradient_sums(df: DataFrame, net: Network, features: Sequence[str], label: str, loss: str):
    """Loss and gradient sums over all rows, plus the row count."""
    feats, lab = list(features), label
    like = net.params()
    size = 2 + sum(a.size for a in like)

    def run(batches):
        vec = np.zeros(size)
        for b in _pieces(batches):
            x, y = _batch_arrays(b, feats, lab)
            l, g = net.loss_and_grads(x, y, loss, mean=False)
            vec += np.concatenate([[l, x.shape[0]], _flatten(g)])
        yield _emit(vec)

    vec = _sum_vectors(df.select(*feats, lab).mapInArrow(run, _VEC_SCHEMA), size)
    return float(vec[0]), _unflatten(vec[2:], like), int(round(vec[1]))


def fit_full_batch(df: DataFrame, features: Sequence[str], label: str, sizes: Sequence[int], head: str,
                   loss: str, lr: float, epochs: int, seed: int, optimizer: type = Adam,
                   after_step: Callable[[Network], None] | None = None) -> tuple[Network, list[float]]:
    """Full-batch training; returns the network and the loss after each epoch.

    Each epoch is one Spark job summing per-partition gradients; the loss
    reported for epoch ``e`` is measured at the weights after its step, which
    ``after_step`` may read or constrain.
    """
    cached = _spread(df.select(*features, label))
    net = Network.init(sizes, head, seed)
    opt = optimizer(net.params(), lr)
    history = []
    _, grads, n = gradient_sums(cached, net, features, label, loss)
    for _ in range(epochs):
        net.set_params(opt.step(net.params(), [g / n for g in grads]))
        if after_step:
            after_step(net)
        total, grads, n = gradient_sums(cached, net, features, label, loss)
        history.append(total / n)
    cached.unpersist()
    return net, history


def shuffled_place(key: str, count: int, epoch: int, seed: int) -> Column:
    """Place of each row in the order of an epoch.  Row numbers step through the
    table by a stride of the epoch's own that meets every row once; as they
    were given at random, so are the batches."""
    draw = np.random.default_rng([seed, epoch])
    stride = next(s for s in map(int, draw.integers(1, max(count, 2), 1000)) if math.gcd(s, count) == 1)
    number = F.col(key).cast("long" if count < 1 << 31 else "decimal(38, 0)")  # the product must fit
    return F.pmod(number * stride + int(draw.integers(count)), F.lit(count)).cast("long")


def fit_mini_batch(df: DataFrame, key: str, features: Sequence[str], label: str, sizes: Sequence[int], head: str,
                   loss: str, lr: float, epochs: int, batch_size: int, seed: int, dropout: float = 0.0, decay: float = 0.0,
                   task_rows: int = 1 << 19) -> list[tuple[Network, float]]:
    """Mini-batch Adam: one step for each batch of the whole table, which is
    shuffled anew every epoch.  Returns the network and the mean batch loss
    after each epoch.

    ``key`` numbers the rows 0, 1, ... without gaps, in random order.  It alone
    decides which rows form a batch, so the result does not depend on how the
    table is stored.  Each step needs the one before it: tasks of at most
    ``task_rows`` rows (a whole number of batches) train one after the other and
    hand on weights and moments.  A larger table takes longer, but no more
    memory, and a lost task repeats only its own steps.  While an epoch trains,
    the other cores lay out the rows of the next one by task, so that each task
    reads its own rows only.
    """
    cached = df.select(key, *features, label).persist()
    count, feats = cached.count(), list(features)
    net = Network.init(sizes, head, seed)
    like, history = net.params(), []
    weights, steps = _flatten(like), Adam([_flatten(like)], lr, decay=decay)
    drawn = max(1, min(task_rows, DRAW_ROWS) // batch_size) * batch_size
    span = max(1, task_rows // drawn) * drawn
    tasks = -(-count // span)

    def laid_out(epoch: int) -> DataFrame:
        rows = cached.withColumn("_place", shuffled_place(key, count, epoch, seed)).drop(key)
        rows = rows.withColumn("_task", F.floor(F.col("_place") / span))
        if tasks > 1:
            rows = rows.repartition(tasks, "_task").sortWithinPartitions("_task").persist()
            rows.count()
        return rows

    def job(start: int, epoch: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [(b.column("_place").to_numpy(), *_batch_arrays(b, feats, label)) for b in batches if b.num_rows]
            places, x, y = (np.concatenate(parts) for parts in zip(*own))
            order, now, losses = np.argsort(places), weights, []
            with ThreadPoolExecutor(1) as ahead:
                for at in range(0, len(order), batch_size):
                    if at % drawn == 0:
                        masks = Dropout(dropout, [seed, epoch, start + at], ahead) if dropout else None
                    batch = order[at:at + batch_size]
                    net.set_params(_unflatten(now, like))
                    total, gradients = net.loss_and_grads(x[batch], y[batch], loss, masks)
                    now, = steps.step([now], [_flatten(gradients)])
                    losses.append(total)
            yield pa.record_batch({"losses": [losses], "weights": [now], "m": steps.m, "v": steps.v})
        return run

    with ThreadPoolExecutor(1) as ahead:
        later = ahead.submit(laid_out, 1) if count else None
        for epoch in range(1, epochs + 1):
            losses, rows = [], later.result() if later else None
            if count and epoch < epochs:
                later = ahead.submit(laid_out, epoch + 1)
            for task in range(tasks):
                own = rows.where(F.col("_task") == task).drop("_task").coalesce(1)
                done = own.mapInArrow(job(task * span, epoch), "losses array<double>, weights array<double>, "
                                      "m array<double>, v array<double>").collect()[0]
                weights, steps.m, steps.v = np.array(done.weights), [np.array(done.m)], [np.array(done.v)]
                steps.t += len(done.losses)
                losses += done.losses
            if tasks > 1:
                rows.unpersist()
            after = Network(list(sizes), head)
            after.set_params(_unflatten(weights, like))
            history.append((after, float(np.mean(losses)) if losses else math.nan))
    cached.unpersist()
    return history


def predict(df: DataFrame, net: Network, features: Sequence[str], out_col: str = "prediction",
            keep: Sequence[str] = ()) -> DataFrame:
    """Scores rows with broadcast weights in Arrow batches.

    For a log-softmax head the output is the array of log-probabilities.
    """
    feats, keep = list(features), list(keep)
    multi = net.head == "log_softmax"
    schema_fields = [df.schema[c] for c in keep]

    def run(batches):
        for b in batches:
            x = np.column_stack([np.nan_to_num(b.column(f).to_numpy(zero_copy_only=False).astype(np.float64))
                                 for f in feats]) if b.num_rows else np.zeros((0, len(feats)))
            out, _, _ = net.forward(x) if b.num_rows else (np.zeros((0, net.sizes[-1])), None, None)
            cols = {c: b.column(c) for c in keep}
            cols[out_col] = pa.array(out.tolist() if multi else out[:, 0].tolist(),
                                     type=pa.list_(pa.float64()) if multi else pa.float64())
            yield pa.RecordBatch.from_pydict(cols)

    schema = T.StructType(schema_fields + [T.StructField(
        out_col, T.ArrayType(T.DoubleType()) if multi else T.DoubleType())])
    return df.select(*keep, *[c for c in feats if c not in keep]).mapInArrow(run, schema)


def _stack(col: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if col.null_count:
        raise ValueError("a state is null")
    lengths = np.diff(col.offsets.to_numpy())
    if (lengths != lengths[0]).any():
        raise ValueError("states differ in length")
    return col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(col), -1)


def q_targets(df: DataFrame, target: Network, gamma: float) -> DataFrame:
    """Blocks of logged steps, each a matrix in binary form: state, action and
    ``r + gamma * (1 - done) * max_a Q(s', a)`` of the target network."""
    def run(batches):
        for b in _pieces(batches):
            r, d = (b.column(name).to_numpy(zero_copy_only=False).astype(np.float64) for name in ("reward", "done"))
            q_next = target.forward(_stack(b.column("next_state")))[0]
            action = b.column("action").to_numpy(zero_copy_only=False)
            block = np.column_stack([_stack(b.column("state")), action, r + gamma * (1.0 - d) * q_next.max(axis=1)])
            yield pa.record_batch({"block": pa.array([block.tobytes()], pa.binary())})

    return df.select("state", "action", "reward", "next_state", "done").mapInArrow(run, "block binary")


def q_gradient_sums(df: DataFrame, online: Network):
    """Half squared TD error and its gradient, summed over the blocks of
    ``q_targets``."""
    like = online.params()
    size = 2 + sum(a.size for a in like)

    def run(batches):
        vec = np.zeros(size)
        for block in (block for b in batches for block in b.column("block")):
            rows = np.frombuffer(block.as_buffer()).reshape(-1, online.sizes[0] + 2)
            a, idx = rows[:, -2].astype(np.int64), np.arange(len(rows))
            out, acts, masks = online.forward(rows[:, :-2])
            err = out[idx, a] - rows[:, -1]
            d_out = np.zeros_like(out)
            d_out[idx, a] = err
            g = online.backward(acts, masks, d_out)
            vec += np.concatenate([[float(0.5 * (err ** 2).sum()), len(a)], _flatten(g)])
        yield _emit(vec)

    vec = _sum_vectors(df.mapInArrow(run, _VEC_SCHEMA), size)
    return float(vec[0]), _unflatten(vec[2:], like), int(round(vec[1]))


def fit_q(df: DataFrame, state_size: int, actions: int, hidden: Sequence[int] = (64, 64), gamma: float = 0.99,
          lr: float = 1e-3, iterations: int = 100, sync_every: int = 20, seed: int = 42):
    """Fitted Q-iteration on logged transitions with a periodically copied
    target network; each iteration is one full-batch Adam step (one Spark
    job).  The targets change with the target network only, and are kept until
    then.  Returns the online network and per-iteration (loss, synced)."""
    cached = _spread(df.select("state", "action", "reward", "next_state", "done"))
    online = Network.init([state_size, *hidden, actions], "linear", seed)
    opt = Adam(online.params(), lr)
    history, aimed = [], None
    for it in range(1, iterations + 1):
        if aimed is None:
            target = Network(online.sizes, "linear")
            target.set_params([p.copy() for p in online.params()])
            aimed = q_targets(cached, target, gamma).persist()
        total, grads, n = q_gradient_sums(aimed, online)
        online.set_params(opt.step(online.params(), [g / n for g in grads]))
        synced = it % sync_every == 0
        if synced:
            aimed.unpersist()
            aimed = None
        history.append((it, total / n, synced))
    if aimed is not None:
        aimed.unpersist()
    cached.unpersist()
    return online, history
