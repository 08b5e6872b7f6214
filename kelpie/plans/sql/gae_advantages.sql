WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM transitions WHERE agent = 'molecule_ppo'),
d AS (
  SELECT s.episode_id, s.step,
         CASE WHEN s.value IS NOT NULL AND s.next_value IS NOT NULL
              THEN s.reward + 0.95 * s.next_value * (1 - CAST(s.done AS INTEGER)) - s.value END AS delta,
         row_number() OVER (PARTITION BY s.episode_id ORDER BY s.step) - 1 AS pos
  FROM s
),
seg AS (
  SELECT *, coalesce(sum(CASE WHEN delta IS NULL THEN 1 ELSE 0 END)
                     OVER (PARTITION BY episode_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS sg
  FROM d
),
chain AS (SELECT *, pos - min(pos) OVER (PARTITION BY episode_id, sg) AS rel FROM seg WHERE delta IS NOT NULL),
gae AS (
  SELECT episode_id, step,
         sum(delta * pow(0.9025, rel)) OVER (PARTITION BY episode_id, sg ORDER BY rel
                                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / pow(0.9025, rel) AS advantage
  FROM chain
)
SELECT episode_id, step, advantage FROM gae
