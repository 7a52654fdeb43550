-- Per applicant: earlier applications at this lender.
SELECT sk_id_curr,
       count(*) AS prev_count,
       count(*) FILTER (WHERE name_contract_status = 'Refused') AS refused,
       count(*) FILTER (WHERE name_contract_status = 'Canceled') AS canceled,
       count(*) FILTER (WHERE name_contract_status = 'Approved') AS approved,
       avg(amt_annuity) AS mean_annuity,
       count(DISTINCT name_goods_category) AS goods_categories,
       CAST(count(*) FILTER (WHERE name_contract_status IN ('Refused', 'Canceled')) AS DOUBLE) / count(*) AS refusal_rate
FROM prior_apps GROUP BY sk_id_curr
