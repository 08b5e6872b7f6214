WITH acc AS (SELECT DISTINCT ON (account_id) * FROM credit_accounts),
pri AS (SELECT default_next_month AS label, count(*) * 1.0 / sum(count(*)) OVER () AS prior FROM acc GROUP BY 1)
SELECT a.default_next_month AS label, 'limit_bal' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.limit_bal) OR isinf(a.limit_bal) THEN a.limit_bal END)::BIGINT AS n, avg(CASE WHEN isfinite(a.limit_bal) OR isinf(a.limit_bal) THEN a.limit_bal END) AS mean, stddev_pop(CASE WHEN isfinite(a.limit_bal) OR isinf(a.limit_bal) THEN a.limit_bal END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'education' AS feature, any_value(p.prior) AS prior, count(a.education)::BIGINT AS n, avg(a.education) AS mean, stddev_pop(a.education) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'marriage' AS feature, any_value(p.prior) AS prior, count(a.marriage)::BIGINT AS n, avg(a.marriage) AS mean, stddev_pop(a.marriage) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'age' AS feature, any_value(p.prior) AS prior, count(a.age)::BIGINT AS n, avg(a.age) AS mean, stddev_pop(a.age) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'pay_1' AS feature, any_value(p.prior) AS prior, count(a.pay_1)::BIGINT AS n, avg(a.pay_1) AS mean, stddev_pop(a.pay_1) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'pay_2' AS feature, any_value(p.prior) AS prior, count(a.pay_2)::BIGINT AS n, avg(a.pay_2) AS mean, stddev_pop(a.pay_2) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'pay_3' AS feature, any_value(p.prior) AS prior, count(a.pay_3)::BIGINT AS n, avg(a.pay_3) AS mean, stddev_pop(a.pay_3) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'pay_4' AS feature, any_value(p.prior) AS prior, count(a.pay_4)::BIGINT AS n, avg(a.pay_4) AS mean, stddev_pop(a.pay_4) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'pay_5' AS feature, any_value(p.prior) AS prior, count(a.pay_5)::BIGINT AS n, avg(a.pay_5) AS mean, stddev_pop(a.pay_5) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'pay_6' AS feature, any_value(p.prior) AS prior, count(a.pay_6)::BIGINT AS n, avg(a.pay_6) AS mean, stddev_pop(a.pay_6) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'bill_amt_1' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.bill_amt_1) OR isinf(a.bill_amt_1) THEN a.bill_amt_1 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.bill_amt_1) OR isinf(a.bill_amt_1) THEN a.bill_amt_1 END) AS mean, stddev_pop(CASE WHEN isfinite(a.bill_amt_1) OR isinf(a.bill_amt_1) THEN a.bill_amt_1 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'bill_amt_2' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.bill_amt_2) OR isinf(a.bill_amt_2) THEN a.bill_amt_2 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.bill_amt_2) OR isinf(a.bill_amt_2) THEN a.bill_amt_2 END) AS mean, stddev_pop(CASE WHEN isfinite(a.bill_amt_2) OR isinf(a.bill_amt_2) THEN a.bill_amt_2 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'bill_amt_3' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.bill_amt_3) OR isinf(a.bill_amt_3) THEN a.bill_amt_3 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.bill_amt_3) OR isinf(a.bill_amt_3) THEN a.bill_amt_3 END) AS mean, stddev_pop(CASE WHEN isfinite(a.bill_amt_3) OR isinf(a.bill_amt_3) THEN a.bill_amt_3 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'bill_amt_4' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.bill_amt_4) OR isinf(a.bill_amt_4) THEN a.bill_amt_4 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.bill_amt_4) OR isinf(a.bill_amt_4) THEN a.bill_amt_4 END) AS mean, stddev_pop(CASE WHEN isfinite(a.bill_amt_4) OR isinf(a.bill_amt_4) THEN a.bill_amt_4 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'bill_amt_5' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.bill_amt_5) OR isinf(a.bill_amt_5) THEN a.bill_amt_5 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.bill_amt_5) OR isinf(a.bill_amt_5) THEN a.bill_amt_5 END) AS mean, stddev_pop(CASE WHEN isfinite(a.bill_amt_5) OR isinf(a.bill_amt_5) THEN a.bill_amt_5 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'bill_amt_6' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.bill_amt_6) OR isinf(a.bill_amt_6) THEN a.bill_amt_6 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.bill_amt_6) OR isinf(a.bill_amt_6) THEN a.bill_amt_6 END) AS mean, stddev_pop(CASE WHEN isfinite(a.bill_amt_6) OR isinf(a.bill_amt_6) THEN a.bill_amt_6 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'paid_amt_1' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.paid_amt_1) OR isinf(a.paid_amt_1) THEN a.paid_amt_1 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.paid_amt_1) OR isinf(a.paid_amt_1) THEN a.paid_amt_1 END) AS mean, stddev_pop(CASE WHEN isfinite(a.paid_amt_1) OR isinf(a.paid_amt_1) THEN a.paid_amt_1 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'paid_amt_2' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.paid_amt_2) OR isinf(a.paid_amt_2) THEN a.paid_amt_2 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.paid_amt_2) OR isinf(a.paid_amt_2) THEN a.paid_amt_2 END) AS mean, stddev_pop(CASE WHEN isfinite(a.paid_amt_2) OR isinf(a.paid_amt_2) THEN a.paid_amt_2 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'paid_amt_3' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.paid_amt_3) OR isinf(a.paid_amt_3) THEN a.paid_amt_3 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.paid_amt_3) OR isinf(a.paid_amt_3) THEN a.paid_amt_3 END) AS mean, stddev_pop(CASE WHEN isfinite(a.paid_amt_3) OR isinf(a.paid_amt_3) THEN a.paid_amt_3 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'paid_amt_4' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.paid_amt_4) OR isinf(a.paid_amt_4) THEN a.paid_amt_4 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.paid_amt_4) OR isinf(a.paid_amt_4) THEN a.paid_amt_4 END) AS mean, stddev_pop(CASE WHEN isfinite(a.paid_amt_4) OR isinf(a.paid_amt_4) THEN a.paid_amt_4 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'paid_amt_5' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.paid_amt_5) OR isinf(a.paid_amt_5) THEN a.paid_amt_5 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.paid_amt_5) OR isinf(a.paid_amt_5) THEN a.paid_amt_5 END) AS mean, stddev_pop(CASE WHEN isfinite(a.paid_amt_5) OR isinf(a.paid_amt_5) THEN a.paid_amt_5 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
UNION ALL
SELECT a.default_next_month AS label, 'paid_amt_6' AS feature, any_value(p.prior) AS prior, count(CASE WHEN isfinite(a.paid_amt_6) OR isinf(a.paid_amt_6) THEN a.paid_amt_6 END)::BIGINT AS n, avg(CASE WHEN isfinite(a.paid_amt_6) OR isinf(a.paid_amt_6) THEN a.paid_amt_6 END) AS mean, stddev_pop(CASE WHEN isfinite(a.paid_amt_6) OR isinf(a.paid_amt_6) THEN a.paid_amt_6 END) AS stddev FROM acc a JOIN pri p ON p.label = a.default_next_month GROUP BY a.default_next_month
