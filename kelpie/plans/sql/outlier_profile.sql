WITH st AS (
  SELECT 'limit_bal' AS column_name, avg((CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END)) AS mean, stddev_samp((CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'sex' AS column_name, avg(sex) AS mean, stddev_samp(sex) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'education' AS column_name, avg(education) AS mean, stddev_samp(education) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'marriage' AS column_name, avg(marriage) AS mean, stddev_samp(marriage) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'age' AS column_name, avg(age) AS mean, stddev_samp(age) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'pay_1' AS column_name, avg(pay_1) AS mean, stddev_samp(pay_1) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'pay_2' AS column_name, avg(pay_2) AS mean, stddev_samp(pay_2) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'pay_3' AS column_name, avg(pay_3) AS mean, stddev_samp(pay_3) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'pay_4' AS column_name, avg(pay_4) AS mean, stddev_samp(pay_4) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'pay_5' AS column_name, avg(pay_5) AS mean, stddev_samp(pay_5) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'pay_6' AS column_name, avg(pay_6) AS mean, stddev_samp(pay_6) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_1' AS column_name, avg((CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END)) AS mean, stddev_samp((CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_2' AS column_name, avg((CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END)) AS mean, stddev_samp((CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_3' AS column_name, avg((CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END)) AS mean, stddev_samp((CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_4' AS column_name, avg((CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END)) AS mean, stddev_samp((CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_5' AS column_name, avg((CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END)) AS mean, stddev_samp((CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'bill_amt_6' AS column_name, avg((CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END)) AS mean, stddev_samp((CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_1' AS column_name, avg((CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END)) AS mean, stddev_samp((CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_2' AS column_name, avg((CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END)) AS mean, stddev_samp((CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_3' AS column_name, avg((CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END)) AS mean, stddev_samp((CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_4' AS column_name, avg((CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END)) AS mean, stddev_samp((CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_5' AS column_name, avg((CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END)) AS mean, stddev_samp((CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'paid_amt_6' AS column_name, avg((CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END)) AS mean, stddev_samp((CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END)) AS sd FROM credit_accounts
  UNION ALL
  SELECT 'default_next_month' AS column_name, avg(default_next_month) AS mean, stddev_samp(default_next_month) AS sd FROM credit_accounts
),
o AS (
  SELECT 'limit_bal' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'limit_bal') s
  UNION ALL
  SELECT 'sex' AS column_name, count(*) FILTER (WHERE sex < s.mean - 3 * s.sd OR sex > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'sex') s
  UNION ALL
  SELECT 'education' AS column_name, count(*) FILTER (WHERE education < s.mean - 3 * s.sd OR education > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'education') s
  UNION ALL
  SELECT 'marriage' AS column_name, count(*) FILTER (WHERE marriage < s.mean - 3 * s.sd OR marriage > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'marriage') s
  UNION ALL
  SELECT 'age' AS column_name, count(*) FILTER (WHERE age < s.mean - 3 * s.sd OR age > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'age') s
  UNION ALL
  SELECT 'pay_1' AS column_name, count(*) FILTER (WHERE pay_1 < s.mean - 3 * s.sd OR pay_1 > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'pay_1') s
  UNION ALL
  SELECT 'pay_2' AS column_name, count(*) FILTER (WHERE pay_2 < s.mean - 3 * s.sd OR pay_2 > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'pay_2') s
  UNION ALL
  SELECT 'pay_3' AS column_name, count(*) FILTER (WHERE pay_3 < s.mean - 3 * s.sd OR pay_3 > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'pay_3') s
  UNION ALL
  SELECT 'pay_4' AS column_name, count(*) FILTER (WHERE pay_4 < s.mean - 3 * s.sd OR pay_4 > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'pay_4') s
  UNION ALL
  SELECT 'pay_5' AS column_name, count(*) FILTER (WHERE pay_5 < s.mean - 3 * s.sd OR pay_5 > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'pay_5') s
  UNION ALL
  SELECT 'pay_6' AS column_name, count(*) FILTER (WHERE pay_6 < s.mean - 3 * s.sd OR pay_6 > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'pay_6') s
  UNION ALL
  SELECT 'bill_amt_1' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'bill_amt_1') s
  UNION ALL
  SELECT 'bill_amt_2' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'bill_amt_2') s
  UNION ALL
  SELECT 'bill_amt_3' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'bill_amt_3') s
  UNION ALL
  SELECT 'bill_amt_4' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'bill_amt_4') s
  UNION ALL
  SELECT 'bill_amt_5' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'bill_amt_5') s
  UNION ALL
  SELECT 'bill_amt_6' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'bill_amt_6') s
  UNION ALL
  SELECT 'paid_amt_1' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'paid_amt_1') s
  UNION ALL
  SELECT 'paid_amt_2' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'paid_amt_2') s
  UNION ALL
  SELECT 'paid_amt_3' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'paid_amt_3') s
  UNION ALL
  SELECT 'paid_amt_4' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'paid_amt_4') s
  UNION ALL
  SELECT 'paid_amt_5' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'paid_amt_5') s
  UNION ALL
  SELECT 'paid_amt_6' AS column_name, count(*) FILTER (WHERE (CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END) < s.mean - 3 * s.sd OR (CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END) > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'paid_amt_6') s
  UNION ALL
  SELECT 'default_next_month' AS column_name, count(*) FILTER (WHERE default_next_month < s.mean - 3 * s.sd OR default_next_month > s.mean + 3 * s.sd)::BIGINT AS outliers, count(*) AS n FROM credit_accounts, (SELECT * FROM st WHERE column_name = 'default_next_month') s
)
SELECT st.column_name, st.mean, st.sd AS stddev, coalesce(o.outliers, 0)::BIGINT AS outliers,
       round_even(coalesce(o.outliers, 0) * 1.0 / o.n, 3) AS share
FROM st JOIN o USING (column_name)
