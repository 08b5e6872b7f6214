SELECT default_next_month AS label,
       count(*)::BIGINT AS rows,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM credit_accounts
GROUP BY default_next_month
