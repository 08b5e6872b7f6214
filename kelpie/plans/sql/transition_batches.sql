WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions)
SELECT run_id, agent, episode_id, step,
       (row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1)::INTEGER AS position,
       floor((row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1) / 10)::INTEGER AS rollout,
       reward * (CASE WHEN agent = 'pendulum_ac' THEN 0.01 ELSE 1.0 END) AS scaled_reward,
       CASE WHEN done THEN 0.0 ELSE 1.0 END AS mask, state, action, next_state
FROM s
