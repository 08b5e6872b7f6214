WITH b AS (SELECT DISTINCT ON (run_id, epoch, phase, batch) * FROM training_batches)
SELECT run_id, epoch,
       avg(CASE WHEN phase = 'train' AND (isfinite(loss) OR isinf(loss)) THEN loss END) AS train_loss,
       avg(CASE WHEN phase = 'dev' AND (isfinite(loss) OR isinf(loss)) THEN loss END) AS dev_loss,
       avg(CASE WHEN phase = 'train' THEN correct::DOUBLE / nullif(rows, 0) END) AS train_accuracy,
       avg(CASE WHEN phase = 'dev' THEN correct::DOUBLE / nullif(rows, 0) END) AS dev_accuracy,
       count(*) FILTER (WHERE phase = 'train')::BIGINT AS train_batches,
       count(*) FILTER (WHERE phase = 'dev')::BIGINT AS dev_batches
FROM b GROUP BY run_id, epoch
