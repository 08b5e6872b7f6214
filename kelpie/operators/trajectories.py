"""Analytics over logged reinforcement-learning transitions.

A log row is one step ``(run_id, episode_id, step, state, action, reward,
next_state, done)`` plus model outputs.  Per-step quantities are column
arithmetic or higher-order array functions; per-episode quantities use
windows over one episode, whose length is bounded by the environment's
horizon; per-run quantities over episodes use the range-partitioned scan, so
a run holding a large share of the log is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelpie.functions import arrays as A
from kelpie.functions.random import seeded_uniform
from kelpie.operators.scan import ordered_scan
from kelpie.session import materialize

EPISODE = "episode_id"
STEP = "step"


def dedupe_steps(log: DataFrame) -> DataFrame:
    """One row per (episode_id, step); repeated rows are copies.

    An aggregation, so a large group of copies is collapsed on the map side.
    """
    return log.dropDuplicates([EPISODE, STEP])


def by_agent(values: dict[str, float], default: float | None = None) -> Column:
    """A per-agent constant (e.g. a discount factor) as a column."""
    expr = F.lit(default)
    for agent, v in values.items():
        expr = F.when(F.col("agent") == agent, F.lit(v)).otherwise(expr)
    return expr


def with_position(log: DataFrame, name: str = "position") -> DataFrame:
    """0-based rank of each step among its episode's present steps."""
    w = Window.partitionBy(EPISODE).orderBy(STEP)
    return log.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def build_transitions(log: DataFrame, reward_scale: Column, rollout: int = 10) -> DataFrame:
    """Training-ready steps: position, rollout number, scaled reward, mask."""
    steps = with_position(log)
    return steps.select(
        "run_id", "agent", EPISODE, STEP, "position",
        F.floor(F.col("position") / rollout).cast("int").alias("rollout"),
        (F.col("reward") * reward_scale).alias("scaled_reward"),
        F.when(F.col("done"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("mask"),
        "state", "action", "next_state")


def episode_summary(log: DataFrame) -> DataFrame:
    """Per episode: steps, total and final reward, ended, time span."""
    return log.groupBy(EPISODE).agg(
        F.first("run_id").alias("run_id"), F.first("agent").alias("agent"),
        F.count(F.lit(1)).alias("steps"), F.sum("reward").alias("total_reward"),
        F.max_by("reward", STEP).alias("final_reward"), F.max_by("done", STEP).alias("ended"),
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("finished_at"))


def reverse_discounted(df: DataFrame, partition: Sequence[str], position: str, value: Column,
                       factor: Column) -> Column:
    """``G_t = v_t + factor * G_(t+1)`` over consecutive positions, as windows.

    Powers of ``factor`` would underflow over a very long partition, so the sum
    goes to the end of the next block of positions.  A block is so long that
    what lies beyond weighs less than e^-300.
    """
    block_size = F.when((factor > 0) & (factor < 1), F.greatest(F.lit(1), F.floor(-300 / F.log(factor)))).otherwise(1 << 31)
    block = F.floor(F.col(position) / block_size)
    weight = F.pow(factor, F.col(position) - block * block_size)
    rest_of_block = F.sum(value * weight).over(
        Window.partitionBy(*partition, block).orderBy(F.desc(position)).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_block = F.sum(value * weight).over(Window.partitionBy(*partition).orderBy(block).rangeBetween(1, 1))
    return (rest_of_block + F.coalesce(next_block, F.lit(0.0)) * F.pow(factor, block_size)) / weight


def discounted_returns(log: DataFrame, gamma: Column) -> DataFrame:
    """Raw return of every step and its z-score within the episode
    (sample deviation; the raw value for one-step episodes, null when the
    deviation is 0)."""
    steps = with_position(log)
    g = steps.withColumn("_gamma", gamma).withColumn(
        "return_raw", reverse_discounted(steps, [EPISODE], "position", F.col("reward"), F.col("_gamma")))
    w = Window.partitionBy(EPISODE)
    mean, sd, n = F.avg("return_raw").over(w), F.stddev_samp("return_raw").over(w), F.count(F.lit(1)).over(w)
    norm = (F.when(n == 1, F.col("return_raw"))
            .when(sd == 0, F.lit(None).cast("double"))
            .otherwise((F.col("return_raw") - mean) / sd))
    return g.withColumn("return_norm", norm).drop("_gamma")


def horizon_discount(log: DataFrame, factor: float = 0.9, max_steps: int = 40) -> DataFrame:
    """``score * factor^(max_steps - steps_taken)``; 0 for an invalid state."""
    taken = (F.col(STEP) + 1).cast("int")
    return log.select(EPISODE, STEP, taken.alias("steps_taken"),
                      F.coalesce(F.col("score") * F.pow(F.lit(factor), max_steps - taken), F.lit(0.0))
                      .alias("discounted"))


def td_errors(log: DataFrame, gamma: Column, reward_scale: Column) -> DataFrame:
    """Target ``r * scale + gamma * V(s') * (1 - done)`` and delta ``target - V(s)``."""
    rows = log.where(F.col("value").isNotNull() & F.col("next_value").isNotNull())
    target = (F.col("reward") * reward_scale
              + gamma * F.col("next_value") * (1 - F.col("done").cast("double")))
    return rows.withColumn("target", target).withColumn("delta", F.col("target") - F.col("value"))


def gae(steps: DataFrame, gamma: float, lam: float) -> DataFrame:
    """Generalized advantages ``A_t = delta_t + gamma * lam * A_(t+1)``.

    ``steps`` holds every present step of the episodes with ``delta`` null
    where the step has no TD error; such a step breaks the chain.
    """
    pos = with_position(steps)
    after = Window.partitionBy(EPISODE).orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, -1)
    pos = pos.withColumn("_seg", F.coalesce(F.sum(F.col("delta").isNull().cast("int")).over(after), F.lit(0)))
    chain = pos.where(F.col("delta").isNotNull())
    adv = reverse_discounted(chain, [EPISODE, "_seg"], "position", F.col("delta"), F.lit(gamma * lam))
    return chain.withColumn("advantage", adv).drop("_seg")


def huber(x: Column, threshold: float = 1.0) -> Column:
    ax = F.abs(x)
    return F.when(ax <= threshold, 0.5 * x * x).otherwise(threshold * (ax - 0.5 * threshold))


def clipped_surrogate(ratio: Column, adv: Column, eps: Column) -> Column:
    """``-min(ratio * A, clip(ratio, 1 - eps, 1 + eps) * A)``."""
    clipped = F.least(F.greatest(ratio, 1 - eps), 1 + eps)
    return -F.least(ratio * adv, clipped * adv)


def gaussian_log_prob(action: Column, x: Column, y: Column) -> Column:
    """Log density of ``action`` under N(2 tanh(x), softplus(y)^2)."""
    mu = 2 * F.tanh(x)
    sigma = F.log1p(F.exp(y))
    return -F.log(sigma) - 0.5 * F.log(F.lit(2 * 3.141592653589793)) - ((action - mu) ** 2) / (2 * sigma * sigma)


def categorical_log_prob(scores: Column, action: Column) -> Column:
    """Log of the chosen action's softmax probability."""
    return F.get(A.log_softmax(scores), action.cast("int"))


def episode_numbers(episodes: DataFrame) -> DataFrame:
    """Episodes numbered 0, 1, ... per run by (started_at, episode_id)."""
    numbered = ordered_scan(materialize(episodes, "episodes"), ["run_id"], ["started_at", EPISODE],
                            number="episode_number")
    return numbered.withColumn("episode_number", F.col("episode_number") - 1)


def trailing_mean(episodes: DataFrame, n: int = 100) -> DataFrame:
    """Mean total reward of each episode and up to ``n - 1`` before it.

    Blocks of ``n`` episodes are bounded groups: the trailing sum is this
    block's prefix plus the previous block's suffix, found by an equi-join
    on episode number; no window spans a whole run.
    """
    e = episodes.withColumn("_block", F.floor(F.col("episode_number") / n))
    w = Window.partitionBy("run_id", "_block").orderBy("episode_number")
    e = e.withColumn("_prefix", F.sum("total_reward").over(w))
    totals = e.groupBy("run_id", "_block").agg(F.sum("total_reward").alias("_block_total"))
    prev = e.select("run_id", (F.col("episode_number") + n).alias("episode_number"),
                    F.col("_prefix").alias("_prev_prefix"))
    prev_tot = totals.select("run_id", (F.col("_block") + 1).alias("_block"), "_block_total")
    j = (e.join(prev, ["run_id", "episode_number"], "left")
         .join(prev_tot, ["run_id", "_block"], "left"))
    window_sum = F.col("_prefix") + F.coalesce(F.col("_block_total") - F.col("_prev_prefix"), F.lit(0.0))
    count = F.least(F.col("episode_number") + 1, F.lit(n))
    return j.withColumn("trailing_mean", window_sum / count).drop(
        "_block", "_prefix", "_prev_prefix", "_block_total")


def exploration_rates(episodes: DataFrame) -> DataFrame:
    """Episode- and frame-based exploration rates; ``first_frame`` counts the
    run's steps in earlier-numbered episodes (an exclusive running sum)."""
    framed = ordered_scan(materialize(episodes, "numbered-episodes"), ["run_id"], ["episode_number"],
                          sums={"first_frame": F.col("steps")}, exclusive=True)
    return framed.select(
        "run_id", EPISODE, "episode_number", F.col("first_frame").cast("long").alias("first_frame"),
        (1.0 / (0.1 * F.col("episode_number") + 1)).alias("eps_episode"),
        F.greatest(F.lit(0.01), 0.75 - F.col("first_frame") / 40000.0).alias("eps_frame"),
        F.pow(F.lit(0.99907), F.col("episode_number")).alias("eps_decay"))


def q_targets(log: DataFrame, gamma: float = 0.99) -> DataFrame:
    """Target ``r + gamma * (1 - done) * max Q_target(s')`` and half the
    squared error at the chosen action."""
    rows = log.where(F.col("q").isNotNull() & F.col("next_q").isNotNull())
    q_taken = F.get("q", F.col("action").cast("int"))
    target = F.col("reward") + gamma * (1 - F.col("done").cast("double")) * F.array_max("next_q")
    return rows.select(EPISODE, STEP, "run_id", q_taken.alias("q_taken"), target.alias("target")) \
        .withColumn("half_sq_error", 0.5 * (F.col("q_taken") - F.col("target")) ** 2)


def atom_support(vmin: float = -10.0, vmax: float = 10.0, atoms: int = 51) -> list[float]:
    """Fixed support of the value distribution."""
    step = (vmax - vmin) / (atoms - 1)
    return [vmin + step * j for j in range(atoms)]


def expected_values(logits: Column, support: Sequence[float]) -> Column:
    """Per action: sum over atoms of softmax(logits[a]) * z."""
    z = F.array(*[F.lit(v) for v in support])
    return F.transform(logits, lambda row: A.dot(A.softmax(row), z))


def _project(mass: np.ndarray, r: np.ndarray, d: np.ndarray, z: np.ndarray, gamma: float) -> np.ndarray:
    """Rows of ``mass`` over support ``z`` projected through reward and discount."""
    vmin, vmax, n = float(z[0]), float(z[-1]), len(z)
    dz = (vmax - vmin) / (n - 1)
    atoms = np.arange(n, dtype=np.float64)
    moved = np.where(d[:, None], np.clip(r[:, None], vmin, vmax), np.clip(r[:, None] + gamma * z[None, :], vmin, vmax))
    b = (moved - vmin) / dz
    mass = np.where(d[:, None], np.eye(1, n, 0)[0][None, :], mass)
    weight = np.maximum(0.0, 1.0 - np.abs(b[:, :, None] - atoms[None, None, :]))
    return np.einsum("rj,rji->ri", mass, weight)


def _softmax_rows(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _projection_udf(support: Sequence[float], gamma: float, from_logits: bool):
    z = np.asarray(support, dtype=np.float64)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(values: pd.Series, reward: pd.Series, done: pd.Series) -> pd.Series:
        out = []
        r_all = reward.to_numpy(dtype=np.float64)
        d_all = done.to_numpy(dtype=bool)
        for start in range(0, len(values), 1024):
            chunk = values.iloc[start:start + 1024]
            if from_logits:
                # (rows, actions, atoms): best action by expected value, first on ties.
                logits = np.stack([np.stack([np.asarray(a, dtype=np.float64) for a in v]) for v in chunk])
                probs = _softmax_rows(logits)
                best = np.argmax(probs @ z, axis=1)
                mass = probs[np.arange(len(chunk)), best]
            else:
                mass = np.stack([np.asarray(v, dtype=np.float64) for v in chunk])
            r, d = r_all[start:start + 1024], d_all[start:start + 1024]
            out.extend(_project(mass, r, d, z, gamma))
        return pd.Series(out)

    return project


def project_distribution(df: DataFrame, probs: str, reward: str, done: str, gamma: float,
                         support: Sequence[float], out: str = "target", from_logits: bool = False) -> DataFrame:
    """Categorical projection onto the support, added as column ``out``.

    Each atom moves to ``clip(r + gamma * z)`` (to ``clip(r)`` with mass 1
    when done) and splits its mass between its two neighbours with the
    triangular weight ``max(0, 1 - |b - i|)``, which also covers exact hits.
    With ``from_logits`` the input column holds per-action atom logits and
    the mass is the softmax of the action with the largest expected value.
    The atoms x atoms weighting is matrix work, so it runs as a vectorized
    pandas UDF over Arrow batches rather than as nested SQL lambdas.
    """
    udf = _projection_udf(support, gamma, from_logits)
    return df.withColumn(out, udf(F.col(probs), F.col(reward).cast("double"), F.col(done)))


def replay_sample(log: DataFrame, capacity: int, batch: int, seed: int) -> DataFrame:
    """Per run: the newest ``capacity`` steps, then exactly ``batch`` of them
    drawn without replacement by a seeded hash.

    Both cuts filter on ``row_number`` with a literal bound, which Spark
    plans as a partial window group limit: a large run sends at most
    ``capacity`` rows per map task.  Runs whose buffer is smaller than the
    batch give no rows.
    """
    newest = Window.partitionBy("run_id").orderBy(
        F.col("logged_at").desc(), F.col(EPISODE).desc(), F.col(STEP).desc())
    buffer = log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= capacity)
    buffer = buffer.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("run_id")))
    buffer = buffer.where(F.col("_size") >= batch)
    draw = Window.partitionBy("run_id").orderBy(seeded_uniform(seed, EPISODE, STEP), EPISODE, STEP)
    picked = buffer.withColumn("_d", F.row_number().over(draw)).where(F.col("_d") <= batch)
    return picked.select("run_id", EPISODE, STEP)


def epsilon_greedy(rows: DataFrame, scores: str, eps: Column, seed: int) -> DataFrame:
    """Explore with probability ``eps`` by a seeded draw from the row's key;
    explorers pick uniformly among the actions, others the greedy one."""
    u = seeded_uniform(seed, EPISODE, STEP, F.lit(1))
    pick = F.floor(seeded_uniform(seed, EPISODE, STEP, F.lit(2)) * F.size(scores)).cast("int")
    explored = u < eps
    return rows.select(EPISODE, STEP, explored.alias("explored"),
                       F.when(explored, pick).otherwise(A.argmax(scores)).alias("chosen_action"))
