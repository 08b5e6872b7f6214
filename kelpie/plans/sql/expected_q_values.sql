WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions WHERE logits IS NOT NULL),
q AS (
  SELECT episode_id, step,
         list_transform(logits, lambda row:
           list_sum(list_transform(range(51), lambda j:
             exp(row[j + 1] - list_max(row)) / list_sum(list_transform(row, lambda y: exp(y - list_max(row))))
             * (-10 + 0.4 * j)))) AS q_values
  FROM s
)
SELECT episode_id, step, q_values, (list_position(q_values, list_max(q_values)) - 1)::INTEGER AS greedy FROM q
