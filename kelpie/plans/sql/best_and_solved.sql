WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions),
episodes AS (
  SELECT any_value(run_id) AS run_id, episode_id, count(*)::BIGINT AS steps, sum(reward) AS total_reward,
         min(logged_at) AS started_at
  FROM s GROUP BY episode_id
),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY started_at, episode_id) - 1)::BIGINT AS episode_number
  FROM episodes
),
trail AS (
  SELECT *, avg(total_reward) OVER (PARTITION BY run_id ORDER BY episode_number
                                    ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS trailing_mean
  FROM numbered
)
SELECT run_id, count(*)::BIGINT AS episodes, max(trailing_mean) AS best_trailing_mean,
       min(CASE WHEN trailing_mean >= 199.5 THEN episode_number END) AS solved_at
FROM trail GROUP BY run_id
