-- Share of bureau loan-months paid on time or closed, pooled per applicant.
WITH m AS (SELECT DISTINCT ON (sk_id_bureau, months_balance) * FROM bureau_months),
j AS (SELECT b.sk_id_curr, m.status FROM m JOIN bureau_loans b USING (sk_id_bureau)),
agg AS (SELECT sk_id_curr, count(*) AS months, count(*) FILTER (WHERE status IN ('C', '0', 'X')) AS good_months FROM j GROUP BY sk_id_curr)
SELECT a.sk_id_curr, coalesce(months, 0) AS months, coalesce(good_months, 0) AS good_months,
       CAST(good_months AS DOUBLE) / nullif(months, 0) AS consistency
FROM (SELECT DISTINCT sk_id_curr FROM bureau_loans) a LEFT JOIN agg USING (sk_id_curr)
