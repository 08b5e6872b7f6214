WITH b AS (SELECT min((CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END)) AS lo_limit_bal, max((CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END)) AS hi_limit_bal, min(sex) AS lo_sex, max(sex) AS hi_sex, min(education) AS lo_education, max(education) AS hi_education, min(marriage) AS lo_marriage, max(marriage) AS hi_marriage, min(age) AS lo_age, max(age) AS hi_age, min(pay_1) AS lo_pay_1, max(pay_1) AS hi_pay_1, min(pay_2) AS lo_pay_2, max(pay_2) AS hi_pay_2, min(pay_3) AS lo_pay_3, max(pay_3) AS hi_pay_3, min(pay_4) AS lo_pay_4, max(pay_4) AS hi_pay_4, min(pay_5) AS lo_pay_5, max(pay_5) AS hi_pay_5, min(pay_6) AS lo_pay_6, max(pay_6) AS hi_pay_6, min((CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END)) AS lo_bill_amt_1, max((CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END)) AS hi_bill_amt_1, min((CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END)) AS lo_bill_amt_2, max((CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END)) AS hi_bill_amt_2, min((CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END)) AS lo_bill_amt_3, max((CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END)) AS hi_bill_amt_3, min((CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END)) AS lo_bill_amt_4, max((CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END)) AS hi_bill_amt_4, min((CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END)) AS lo_bill_amt_5, max((CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END)) AS hi_bill_amt_5, min((CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END)) AS lo_bill_amt_6, max((CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END)) AS hi_bill_amt_6, min((CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END)) AS lo_paid_amt_1, max((CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END)) AS hi_paid_amt_1, min((CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END)) AS lo_paid_amt_2, max((CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END)) AS hi_paid_amt_2, min((CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END)) AS lo_paid_amt_3, max((CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END)) AS hi_paid_amt_3, min((CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END)) AS lo_paid_amt_4, max((CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END)) AS hi_paid_amt_4, min((CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END)) AS lo_paid_amt_5, max((CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END)) AS hi_paid_amt_5, min((CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END)) AS lo_paid_amt_6, max((CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END)) AS hi_paid_amt_6 FROM credit_accounts)
SELECT account_id, default_next_month, CASE WHEN hi_limit_bal = lo_limit_bal THEN NULL ELSE ((CASE WHEN isfinite(limit_bal) OR isinf(limit_bal) THEN limit_bal END) - lo_limit_bal) * 1.0 / (hi_limit_bal - lo_limit_bal) END AS limit_bal, CASE WHEN hi_sex = lo_sex THEN NULL ELSE (sex - lo_sex) * 1.0 / (hi_sex - lo_sex) END AS sex, CASE WHEN hi_education = lo_education THEN NULL ELSE (education - lo_education) * 1.0 / (hi_education - lo_education) END AS education, CASE WHEN hi_marriage = lo_marriage THEN NULL ELSE (marriage - lo_marriage) * 1.0 / (hi_marriage - lo_marriage) END AS marriage, CASE WHEN hi_age = lo_age THEN NULL ELSE (age - lo_age) * 1.0 / (hi_age - lo_age) END AS age, CASE WHEN hi_pay_1 = lo_pay_1 THEN NULL ELSE (pay_1 - lo_pay_1) * 1.0 / (hi_pay_1 - lo_pay_1) END AS pay_1, CASE WHEN hi_pay_2 = lo_pay_2 THEN NULL ELSE (pay_2 - lo_pay_2) * 1.0 / (hi_pay_2 - lo_pay_2) END AS pay_2, CASE WHEN hi_pay_3 = lo_pay_3 THEN NULL ELSE (pay_3 - lo_pay_3) * 1.0 / (hi_pay_3 - lo_pay_3) END AS pay_3, CASE WHEN hi_pay_4 = lo_pay_4 THEN NULL ELSE (pay_4 - lo_pay_4) * 1.0 / (hi_pay_4 - lo_pay_4) END AS pay_4, CASE WHEN hi_pay_5 = lo_pay_5 THEN NULL ELSE (pay_5 - lo_pay_5) * 1.0 / (hi_pay_5 - lo_pay_5) END AS pay_5, CASE WHEN hi_pay_6 = lo_pay_6 THEN NULL ELSE (pay_6 - lo_pay_6) * 1.0 / (hi_pay_6 - lo_pay_6) END AS pay_6, CASE WHEN hi_bill_amt_1 = lo_bill_amt_1 THEN NULL ELSE ((CASE WHEN isfinite(bill_amt_1) OR isinf(bill_amt_1) THEN bill_amt_1 END) - lo_bill_amt_1) * 1.0 / (hi_bill_amt_1 - lo_bill_amt_1) END AS bill_amt_1, CASE WHEN hi_bill_amt_2 = lo_bill_amt_2 THEN NULL ELSE ((CASE WHEN isfinite(bill_amt_2) OR isinf(bill_amt_2) THEN bill_amt_2 END) - lo_bill_amt_2) * 1.0 / (hi_bill_amt_2 - lo_bill_amt_2) END AS bill_amt_2, CASE WHEN hi_bill_amt_3 = lo_bill_amt_3 THEN NULL ELSE ((CASE WHEN isfinite(bill_amt_3) OR isinf(bill_amt_3) THEN bill_amt_3 END) - lo_bill_amt_3) * 1.0 / (hi_bill_amt_3 - lo_bill_amt_3) END AS bill_amt_3, CASE WHEN hi_bill_amt_4 = lo_bill_amt_4 THEN NULL ELSE ((CASE WHEN isfinite(bill_amt_4) OR isinf(bill_amt_4) THEN bill_amt_4 END) - lo_bill_amt_4) * 1.0 / (hi_bill_amt_4 - lo_bill_amt_4) END AS bill_amt_4, CASE WHEN hi_bill_amt_5 = lo_bill_amt_5 THEN NULL ELSE ((CASE WHEN isfinite(bill_amt_5) OR isinf(bill_amt_5) THEN bill_amt_5 END) - lo_bill_amt_5) * 1.0 / (hi_bill_amt_5 - lo_bill_amt_5) END AS bill_amt_5, CASE WHEN hi_bill_amt_6 = lo_bill_amt_6 THEN NULL ELSE ((CASE WHEN isfinite(bill_amt_6) OR isinf(bill_amt_6) THEN bill_amt_6 END) - lo_bill_amt_6) * 1.0 / (hi_bill_amt_6 - lo_bill_amt_6) END AS bill_amt_6, CASE WHEN hi_paid_amt_1 = lo_paid_amt_1 THEN NULL ELSE ((CASE WHEN isfinite(paid_amt_1) OR isinf(paid_amt_1) THEN paid_amt_1 END) - lo_paid_amt_1) * 1.0 / (hi_paid_amt_1 - lo_paid_amt_1) END AS paid_amt_1, CASE WHEN hi_paid_amt_2 = lo_paid_amt_2 THEN NULL ELSE ((CASE WHEN isfinite(paid_amt_2) OR isinf(paid_amt_2) THEN paid_amt_2 END) - lo_paid_amt_2) * 1.0 / (hi_paid_amt_2 - lo_paid_amt_2) END AS paid_amt_2, CASE WHEN hi_paid_amt_3 = lo_paid_amt_3 THEN NULL ELSE ((CASE WHEN isfinite(paid_amt_3) OR isinf(paid_amt_3) THEN paid_amt_3 END) - lo_paid_amt_3) * 1.0 / (hi_paid_amt_3 - lo_paid_amt_3) END AS paid_amt_3, CASE WHEN hi_paid_amt_4 = lo_paid_amt_4 THEN NULL ELSE ((CASE WHEN isfinite(paid_amt_4) OR isinf(paid_amt_4) THEN paid_amt_4 END) - lo_paid_amt_4) * 1.0 / (hi_paid_amt_4 - lo_paid_amt_4) END AS paid_amt_4, CASE WHEN hi_paid_amt_5 = lo_paid_amt_5 THEN NULL ELSE ((CASE WHEN isfinite(paid_amt_5) OR isinf(paid_amt_5) THEN paid_amt_5 END) - lo_paid_amt_5) * 1.0 / (hi_paid_amt_5 - lo_paid_amt_5) END AS paid_amt_5, CASE WHEN hi_paid_amt_6 = lo_paid_amt_6 THEN NULL ELSE ((CASE WHEN isfinite(paid_amt_6) OR isinf(paid_amt_6) THEN paid_amt_6 END) - lo_paid_amt_6) * 1.0 / (hi_paid_amt_6 - lo_paid_amt_6) END AS paid_amt_6
FROM credit_accounts, b
