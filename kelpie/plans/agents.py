"""Trajectory analytics over the logged ``transitions`` table.

Each public function takes ``(spark, tables_dir)``.  Repeated log rows (the
same episode and step) count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions import arrays as A
from kelpie.operators import models as M
from kelpie.operators import trajectories as R
from kelpie.sources.tables import read_table

SEED = 42

# Discount factor of each agent.
GAMMA = {"cartpole_dqn": 0.99, "cartpole_c51": 0.99, "pendulum_ac": 0.98, "molecule_ppo": 0.95}
# Reward scale applied before training (pendulum rewards are scaled down).
REWARD_SCALE = {"pendulum_ac": 0.01}
SUPPORT = R.atom_support(-10.0, 10.0, 51)
SOLVED_AT = 199.5


def steps(spark: SparkSession, tables_dir: str, *agents: str) -> DataFrame:
    """The transition log with one row per (episode_id, step), optionally of
    some agents only; the agent filter runs before the dedup so it reaches
    the Parquet scan (an episode belongs to one agent)."""
    log = read_table(spark, tables_dir, "transitions")
    if agents:
        log = log.where(F.col("agent").isin(*agents))
    return R.dedupe_steps(log)


def transition_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled reward, continuation mask and rollout number per step."""
    return R.build_transitions(steps(spark, tables_dir), R.by_agent(REWARD_SCALE, 1.0), 10)


def episode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, total and final reward, end flag and time span per episode."""
    s = R.episode_summary(steps(spark, tables_dir))
    return s.select("run_id", "agent", "episode_id", "steps", "total_reward", "final_reward", "ended",
                    "started_at", "finished_at")


def discounted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and per-episode normalized discounted return of every step."""
    r = R.discounted_returns(steps(spark, tables_dir), R.by_agent(GAMMA))
    return r.select("episode_id", "step", "return_raw", "return_norm")


def horizon_discounted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecule reward discounted by the steps left before the 40-step horizon."""
    return R.horizon_discount(steps(spark, tables_dir, "molecule_ppo"), 0.9, 40)


def _td(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = steps(spark, tables_dir, "pendulum_ac", "molecule_ppo")
    return R.td_errors(log, R.by_agent(GAMMA), R.by_agent(REWARD_SCALE, 1.0))


def td_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step TD target and error for every step with value estimates."""
    return _td(spark, tables_dir).select("episode_id", "step", "target", "delta")


def _gae(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = steps(spark, tables_dir, "molecule_ppo")
    td = R.td_errors(log, R.by_agent(GAMMA), R.by_agent(REWARD_SCALE, 1.0)).select(
        "episode_id", "step", "delta")
    with_delta = log.join(td, ["episode_id", "step"], "left")
    return R.gae(with_delta, GAMMA["molecule_ppo"], 0.95)


def gae_advantages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generalized advantage estimates, accumulated backwards per episode."""
    return _gae(spark, tables_dir).select("episode_id", "step", "advantage")


def clipped_policy_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipped-surrogate policy loss plus Huber value loss per run."""
    td = _td(spark, tables_dir)
    adv = _gae(spark, tables_dir).select("episode_id", "step", "advantage")
    rows = td.join(adv, ["episode_id", "step"], "left")
    a = F.when(F.col("agent") == "pendulum_ac", F.col("delta")).otherwise(F.col("advantage"))
    eps = F.when(F.col("agent") == "pendulum_ac", F.lit(0.2)).otherwise(F.lit(0.1))
    ratio = F.exp(F.col("logp") - F.col("old_logp"))
    per_step = rows.select("run_id", R.clipped_surrogate(ratio, a, eps).alias("surrogate"),
                           R.huber(F.col("value") - F.col("target")).alias("value_term"))
    per_step = per_step.where(F.col("surrogate").isNotNull() & F.col("value_term").isNotNull())
    out = per_step.groupBy("run_id").agg(F.count(F.lit(1)).alias("steps"),
                                         F.avg("surrogate").alias("policy_loss"),
                                         F.avg("value_term").alias("value_loss"))
    return out.withColumn("total_loss", F.col("policy_loss") + F.col("value_loss"))


def actor_critic_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per molecule episode: policy loss -sum(G_norm * logp) and mean Huber
    value loss of V against G_norm."""
    log = steps(spark, tables_dir, "molecule_ppo")
    ret = R.discounted_returns(log, F.lit(GAMMA["molecule_ppo"]))
    used = ret.where(F.col("logp").isNotNull() & F.col("value").isNotNull() & F.col("return_norm").isNotNull())
    return used.groupBy("episode_id").agg(
        F.first("run_id").alias("run_id"), F.count(F.lit(1)).alias("steps"),
        (-F.sum(F.col("return_norm") * F.col("logp"))).alias("policy_loss"),
        F.avg(R.huber(F.col("value") - F.col("return_norm"))).alias("value_loss"))


def action_log_prob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each logged action under its policy.

    Discrete actions follow the softmax over the step's action values, torques
    the normal distribution that the policy outputs give.  It is null where an
    output is null or not a number; steps without outputs have no row.
    """
    log = steps(spark, tables_dir)
    discrete = log.where("q is not null").select(
        "episode_id", "step", "agent", F.lit("categorical").alias("kind"),
        R.categorical_log_prob(F.col("q"), F.col("action")).alias("log_prob"))
    outputs = R.dedupe_steps(read_table(spark, tables_dir, "policy_outputs"))
    density = R.gaussian_log_prob(F.col("action"), F.col("mean_raw"), F.col("scale_raw"))
    torque = log.where("q is null").join(outputs, ["episode_id", "step"]).select(
        "episode_id", "step", "agent", F.lit("gaussian").alias("kind"),
        F.when(~F.isnan(density), density).alias("log_prob"))
    return discrete.unionByName(torque)


def _episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.episode_numbers(R.episode_summary(steps(spark, tables_dir)))


def trailing_mean_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's total reward and the mean over its run's last 100."""
    t = R.trailing_mean(_episodes(spark, tables_dir), 100)
    return t.select("run_id", "episode_number", "episode_id", "total_reward", "trailing_mean")


def best_and_solved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: episodes, best trailing mean and the first solved episode."""
    t = R.trailing_mean(_episodes(spark, tables_dir), 100)
    return t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.max("trailing_mean").alias("best_trailing_mean"),
        F.min(F.when(F.col("trailing_mean") >= SOLVED_AT, F.col("episode_number"))).alias("solved_at"))


def block_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean episode reward per block of 20 consecutive episodes."""
    e = _episodes(spark, tables_dir)
    return e.groupBy("run_id", F.floor(F.col("episode_number") / 20).alias("block")).agg(
        F.count(F.lit(1)).alias("episodes"), F.avg("total_reward").alias("mean_reward"))


def exploration_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode-, frame- and decay-based exploration rates per episode."""
    return R.exploration_rates(_episodes(spark, tables_dir))


def q_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q-learning target and half squared error for each cartpole step."""
    log = steps(spark, tables_dir, "cartpole_dqn", "cartpole_c51")
    return R.q_targets(log, 0.99)


def action_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax, log-softmax and greedy action over each step's Q values."""
    log = steps(spark, tables_dir).where(F.col("q").isNotNull())
    return log.select("episode_id", "step", A.softmax("q").alias("probs"),
                      A.log_softmax("q").alias("log_probs"), A.argmax("q").alias("greedy"))


def expected_q_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected action values of the 51-atom distributions and the greedy action."""
    log = steps(spark, tables_dir).where(F.col("logits").isNotNull())
    q = log.select("episode_id", "step", R.expected_values(F.col("logits"), SUPPORT).alias("q_values"))
    return q.withColumn("greedy", A.argmax("q_values"))


def _projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = steps(spark, tables_dir).where(F.col("next_logits").isNotNull())
    return R.project_distribution(log, "next_logits", "reward", "done", 0.99, SUPPORT, from_logits=True)


def distribution_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state's best-action distribution projected onto the support."""
    return _projection(spark, tables_dir).select("episode_id", "step", "target")


def distribution_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy of the projected target against the chosen action's
    predicted distribution, averaged per run."""
    proj = _projection(spark, tables_dir)
    logp = A.log_softmax(F.get("logits", F.col("action").cast("int")))
    loss = -A.dot("target", logp)
    losses = proj.select("run_id", loss.alias("loss")).where(F.col("loss").isNotNull())
    return losses.groupBy("run_id").agg(F.count(F.lit(1)).alias("steps"), F.avg("loss").alias("loss"))


def replay_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, a seeded batch drawn without replacement from its newest steps."""
    log = steps(spark, tables_dir)
    dqn = R.replay_sample(log.where(F.col("agent") == "cartpole_dqn"), 2000, 64, SEED)
    rest = R.replay_sample(log.where(F.col("agent") != "cartpole_dqn"), 10000, 32, SEED)
    return dqn.unionByName(rest)


def choose_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epsilon-greedy action per cartpole step with its episode's rate."""
    log = steps(spark, tables_dir, "cartpole_dqn", "cartpole_c51").where(F.col("q").isNotNull())
    eps = exploration_schedule(spark, tables_dir).select("episode_id", "eps_episode")
    return R.epsilon_greedy(log.join(eps, "episode_id"), "q", F.col("eps_episode"), SEED)


def elite_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy method per run: episodes are trials scored by their total
    reward, and the mean action is the parameter to be refined."""
    log = steps(spark, tables_dir)
    cands = log.groupBy("run_id", "episode_id").agg(F.sum("reward").alias("score"),
                                                    F.avg("action").alias("candidate"))
    return M.elite_refit(cands, "run_id", "episode_id", "score", "candidate")


def fitted_q_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q-network (64, 64) trained on logged cartpole steps against a target
    network copied every 20 iterations; mean half squared TD error per
    iteration."""
    from kelpie.operators.networks import fit_q
    log = steps(spark, tables_dir, "cartpole_dqn", "cartpole_c51")
    _, history = fit_q(log, 4, 2, (64, 64), 0.99, 1e-3, 100, 20, SEED)
    return spark.createDataFrame(history, "iteration int, loss double, target_synced boolean")
