WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions)
SELECT any_value(run_id) AS run_id, any_value(agent) AS agent, episode_id,
       count(*)::BIGINT AS steps, sum(reward) AS total_reward,
       arg_max(reward, step) AS final_reward, arg_max(done, step) AS ended,
       min(logged_at) AS started_at, max(logged_at) AS finished_at
FROM s GROUP BY episode_id
