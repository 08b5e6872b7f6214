WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions),
p AS (SELECT *, (row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1) AS pos, (CASE WHEN agent = 'pendulum_ac' THEN 0.98 WHEN agent = 'molecule_ppo' THEN 0.95 ELSE 0.99 END) AS gamma FROM s),
g AS (SELECT episode_id, step,
             sum(reward * pow(gamma, pos)) OVER (PARTITION BY episode_id ORDER BY pos
                                                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / pow(gamma, pos) AS return_raw
      FROM p)
SELECT episode_id, step, return_raw,
       CASE WHEN count(*) OVER (PARTITION BY episode_id) = 1 THEN return_raw
            WHEN stddev_samp(return_raw) OVER (PARTITION BY episode_id) = 0 THEN NULL
            ELSE (return_raw - avg(return_raw) OVER (PARTITION BY episode_id))
                 / stddev_samp(return_raw) OVER (PARTITION BY episode_id) END AS return_norm
FROM g
