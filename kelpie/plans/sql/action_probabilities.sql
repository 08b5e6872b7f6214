WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions)
SELECT episode_id, step,
       list_transform(q, lambda x: exp(x - list_max(q)) / list_sum(list_transform(q, lambda y: exp(y - list_max(q))))) AS probs,
       list_transform(q, lambda x: x - list_max(q) - ln(list_sum(list_transform(q, lambda y: exp(y - list_max(q)))))) AS log_probs,
       (list_position(q, list_max(q)) - 1)::INTEGER AS greedy
FROM s WHERE q IS NOT NULL
