WITH per AS (
  SELECT 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'limit_bal' AS column_name, count(*) FILTER (WHERE (limit_bal IS NULL OR NOT (isfinite(limit_bal) OR isinf(limit_bal))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'sex' AS column_name, count(*) FILTER (WHERE sex IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'education' AS column_name, count(*) FILTER (WHERE education IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'marriage' AS column_name, count(*) FILTER (WHERE marriage IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'pay_1' AS column_name, count(*) FILTER (WHERE pay_1 IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'pay_2' AS column_name, count(*) FILTER (WHERE pay_2 IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'pay_3' AS column_name, count(*) FILTER (WHERE pay_3 IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'pay_4' AS column_name, count(*) FILTER (WHERE pay_4 IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'pay_5' AS column_name, count(*) FILTER (WHERE pay_5 IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'pay_6' AS column_name, count(*) FILTER (WHERE pay_6 IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_1' AS column_name, count(*) FILTER (WHERE (bill_amt_1 IS NULL OR NOT (isfinite(bill_amt_1) OR isinf(bill_amt_1))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_2' AS column_name, count(*) FILTER (WHERE (bill_amt_2 IS NULL OR NOT (isfinite(bill_amt_2) OR isinf(bill_amt_2))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_3' AS column_name, count(*) FILTER (WHERE (bill_amt_3 IS NULL OR NOT (isfinite(bill_amt_3) OR isinf(bill_amt_3))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_4' AS column_name, count(*) FILTER (WHERE (bill_amt_4 IS NULL OR NOT (isfinite(bill_amt_4) OR isinf(bill_amt_4))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_5' AS column_name, count(*) FILTER (WHERE (bill_amt_5 IS NULL OR NOT (isfinite(bill_amt_5) OR isinf(bill_amt_5))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_6' AS column_name, count(*) FILTER (WHERE (bill_amt_6 IS NULL OR NOT (isfinite(bill_amt_6) OR isinf(bill_amt_6))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_1' AS column_name, count(*) FILTER (WHERE (paid_amt_1 IS NULL OR NOT (isfinite(paid_amt_1) OR isinf(paid_amt_1))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_2' AS column_name, count(*) FILTER (WHERE (paid_amt_2 IS NULL OR NOT (isfinite(paid_amt_2) OR isinf(paid_amt_2))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_3' AS column_name, count(*) FILTER (WHERE (paid_amt_3 IS NULL OR NOT (isfinite(paid_amt_3) OR isinf(paid_amt_3))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_4' AS column_name, count(*) FILTER (WHERE (paid_amt_4 IS NULL OR NOT (isfinite(paid_amt_4) OR isinf(paid_amt_4))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_5' AS column_name, count(*) FILTER (WHERE (paid_amt_5 IS NULL OR NOT (isfinite(paid_amt_5) OR isinf(paid_amt_5))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_6' AS column_name, count(*) FILTER (WHERE (paid_amt_6 IS NULL OR NOT (isfinite(paid_amt_6) OR isinf(paid_amt_6))))::BIGINT AS missing, count(*) AS n FROM credit_accounts
  UNION ALL
  SELECT 'default_next_month' AS column_name, count(*) FILTER (WHERE default_next_month IS NULL)::BIGINT AS missing, count(*) AS n FROM credit_accounts
)
SELECT column_name, missing, 100.0 * missing / n AS percent FROM per
UNION ALL SELECT '*', sum(missing)::BIGINT, 100.0 * sum(missing) / (max(n) * 25) FROM per
