WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions WHERE agent = 'molecule_ppo'),
p AS (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1 AS pos FROM s),
g AS (SELECT *, sum(reward * pow(0.95, pos)) OVER (PARTITION BY episode_id ORDER BY pos
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / pow(0.95, pos) AS ret FROM p),
n AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY episode_id) = 1 THEN ret
                     WHEN stddev_samp(ret) OVER (PARTITION BY episode_id) = 0 THEN NULL
                     ELSE (ret - avg(ret) OVER (PARTITION BY episode_id)) / stddev_samp(ret) OVER (PARTITION BY episode_id)
                END AS rn FROM g)
SELECT episode_id, any_value(run_id) AS run_id, count(*)::BIGINT AS steps, -sum(rn * logp) AS policy_loss,
       avg((CASE WHEN abs(value - rn) <= 1 THEN 0.5 * (value - rn) * (value - rn) ELSE abs(value - rn) - 0.5 END)) AS value_loss
FROM n WHERE logp IS NOT NULL AND value IS NOT NULL AND rn IS NOT NULL GROUP BY episode_id
