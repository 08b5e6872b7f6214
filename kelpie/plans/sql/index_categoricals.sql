WITH pairs AS (
  SELECT DISTINCT 'limit_bal' AS column_name, CAST((CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'sex' AS column_name, CAST(sex AS DOUBLE) AS value FROM credit_accounts WHERE sex IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'education' AS column_name, CAST(education AS DOUBLE) AS value FROM credit_accounts WHERE education IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'marriage' AS column_name, CAST(marriage AS DOUBLE) AS value FROM credit_accounts WHERE marriage IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'age' AS column_name, CAST(age AS DOUBLE) AS value FROM credit_accounts WHERE age IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pay_1' AS column_name, CAST(pay_1 AS DOUBLE) AS value FROM credit_accounts WHERE pay_1 IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pay_2' AS column_name, CAST(pay_2 AS DOUBLE) AS value FROM credit_accounts WHERE pay_2 IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pay_3' AS column_name, CAST(pay_3 AS DOUBLE) AS value FROM credit_accounts WHERE pay_3 IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pay_4' AS column_name, CAST(pay_4 AS DOUBLE) AS value FROM credit_accounts WHERE pay_4 IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pay_5' AS column_name, CAST(pay_5 AS DOUBLE) AS value FROM credit_accounts WHERE pay_5 IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'pay_6' AS column_name, CAST(pay_6 AS DOUBLE) AS value FROM credit_accounts WHERE pay_6 IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bill_amt_1' AS column_name, CAST((CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bill_amt_2' AS column_name, CAST((CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bill_amt_3' AS column_name, CAST((CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bill_amt_4' AS column_name, CAST((CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bill_amt_5' AS column_name, CAST((CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bill_amt_6' AS column_name, CAST((CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'paid_amt_1' AS column_name, CAST((CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'paid_amt_2' AS column_name, CAST((CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'paid_amt_3' AS column_name, CAST((CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'paid_amt_4' AS column_name, CAST((CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'paid_amt_5' AS column_name, CAST((CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'paid_amt_6' AS column_name, CAST((CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END) AS DOUBLE) AS value FROM credit_accounts WHERE (CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END) IS NOT NULL
),
names(column_name) AS (VALUES ('limit_bal'), ('sex'), ('education'), ('marriage'), ('age'), ('pay_1'), ('pay_2'), ('pay_3'), ('pay_4'), ('pay_5'), ('pay_6'), ('bill_amt_1'), ('bill_amt_2'), ('bill_amt_3'), ('bill_amt_4'), ('bill_amt_5'), ('bill_amt_6'), ('paid_amt_1'), ('paid_amt_2'), ('paid_amt_3'), ('paid_amt_4'), ('paid_amt_5'), ('paid_amt_6')),
counts AS (
  SELECT n.column_name, coalesce(c.k, 0)::BIGINT AS distinct_values
  FROM names n LEFT JOIN (SELECT column_name, count(*) AS k FROM pairs GROUP BY column_name) c USING (column_name)
)
SELECT c.column_name, c.distinct_values, true AS categorical, p.value,
       (row_number() OVER (PARTITION BY c.column_name ORDER BY p.value) - 1)::INTEGER AS category_index
FROM counts c JOIN pairs p USING (column_name) WHERE c.distinct_values <= 4
UNION ALL
SELECT column_name, distinct_values, false, NULL, NULL FROM counts WHERE distinct_values > 4
