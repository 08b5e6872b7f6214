SELECT value, rows, (row_number() OVER (ORDER BY rows DESC, value ASC) - 1)::INTEGER AS label_index
FROM (SELECT CAST(education AS VARCHAR) AS value, count(*)::BIGINT AS rows
      FROM credit_accounts WHERE education IS NOT NULL GROUP BY 1)
