-- Per applicant: counts and sums of loans at other lenders.
SELECT sk_id_curr,
       count(*) AS loan_count,
       count(*) FILTER (WHERE credit_active = 'Active') AS active_count,
       avg(days_credit) AS mean_days_credit,
       coalesce(sum(amt_credit_sum), 0.0) AS credit_sum,
       coalesce(sum(amt_credit_sum_debt), 0.0) AS debt_sum,
       coalesce(sum(amt_credit_sum_overdue), 0.0) AS overdue_sum,
       max(credit_day_overdue) AS max_days_overdue,
       CASE WHEN coalesce(sum(amt_credit_sum), 0.0) = 0 THEN 0.0
            ELSE greatest(0.0, least(1.0, coalesce(sum(amt_credit_sum_overdue), 0.0) / sum(amt_credit_sum))) END AS overdue_ratio
FROM bureau_loans GROUP BY sk_id_curr
