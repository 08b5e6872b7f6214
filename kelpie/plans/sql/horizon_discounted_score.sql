WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions WHERE agent = 'molecule_ppo')
SELECT episode_id, step, (step + 1)::INTEGER AS steps_taken,
       coalesce(score * pow(0.9, 40 - (step + 1)), 0.0) AS discounted
FROM s
