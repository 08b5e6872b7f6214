WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions
           WHERE agent IN ('cartpole_dqn', 'cartpole_c51') AND q IS NOT NULL AND next_q IS NOT NULL),
t AS (SELECT episode_id, step, run_id, q[CAST(action AS INTEGER) + 1] AS q_taken,
             reward + 0.99 * (1 - CAST(done AS INTEGER)) * list_max(next_q) AS target
      FROM s)
SELECT episode_id, step, run_id, q_taken, target, 0.5 * pow(q_taken - target, 2) AS half_sq_error FROM t
