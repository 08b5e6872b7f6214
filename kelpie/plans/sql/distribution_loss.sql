WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions WHERE next_logits IS NOT NULL),
sm AS (
  SELECT *, list_transform(next_logits, lambda r:
              list_transform(r, lambda x: exp(x - list_max(r)) / list_sum(list_transform(r, lambda y: exp(y - list_max(r)))))) AS probs
  FROM s
),
ev AS (
  SELECT *, list_transform(probs, lambda p: list_sum(list_transform(range(51), lambda j: p[j + 1] * (-10 + 0.4 * j)))) AS evs
  FROM sm
),
best AS (SELECT *, probs[list_position(evs, list_max(evs))] AS p FROM ev),
proj AS (
  SELECT episode_id, step, run_id, action, logits,
         CASE WHEN done
              THEN list_transform(range(51), lambda i: greatest(0.0, 1 - abs((least(greatest(reward, -10.0), 10.0) + 10) / 0.4 - i)))
              ELSE list_transform(range(51), lambda i: list_sum(list_transform(range(51), lambda j:
                     p[j + 1] * greatest(0.0, 1 - abs((least(greatest(reward + 0.99 * (-10 + 0.4 * j), -10.0), 10.0) + 10) / 0.4 - i)))))
         END AS target
  FROM best
)
,
chosen AS (SELECT run_id, target, logits[CAST(action AS INTEGER) + 1] AS l FROM proj),
losses AS (
  SELECT run_id, -list_sum(list_transform(range(51), lambda j:
            target[j + 1] * (l[j + 1] - list_max(l) - ln(list_sum(list_transform(l, lambda y: exp(y - list_max(l)))))))) AS loss
  FROM chosen
)
SELECT run_id, count(*)::BIGINT AS steps, avg(loss) AS loss FROM losses WHERE loss IS NOT NULL GROUP BY run_id
