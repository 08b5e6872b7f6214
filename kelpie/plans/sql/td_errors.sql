WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions
           WHERE agent IN ('pendulum_ac', 'molecule_ppo') AND value IS NOT NULL AND next_value IS NOT NULL),
t AS (SELECT *, reward * (CASE WHEN agent = 'pendulum_ac' THEN 0.01 ELSE 1.0 END)
               + (CASE WHEN agent = 'pendulum_ac' THEN 0.98 ELSE 0.95 END) * next_value
                 * (1 - CAST(done AS INTEGER)) AS target
      FROM s)
SELECT episode_id, step, target, target - value AS delta FROM t
