-- Point-in-time behaviour training set: ten ledger features per loan as of
-- its start date, for loans with at least three history rows.
WITH loans AS (
  SELECT loan_id, account_id,
         strptime(CASE WHEN CAST(substr(lpad(CAST(date AS VARCHAR), 6, '0'), 1, 2) AS INT) <= 68 THEN '20' ELSE '19' END
                  || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d')::DATE AS loan_date,
         CASE WHEN status IN ('B', 'D') THEN 1 WHEN status IN ('A', 'C') THEN 0 END AS label
  FROM loan_book
),
ledger AS (
  SELECT DISTINCT ON (txn_id) * FROM ledger_txns
),
h AS (
  SELECT l.loan_id, t.txn_id, t.date, t.amount, t.balance, t.k_symbol,
         coalesce(t.type = 'PRIJEM', false) AS is_credit,
         date_trunc('month', t.date) AS month
  FROM loans l JOIN ledger t ON t.account_id = l.account_id AND t.date <= l.loan_date
),
monthly AS (
  SELECT loan_id, month,
         CAST(sum(CASE WHEN is_credit THEN CAST(amount AS DECIMAL(20,2)) ELSE 0 END) AS DOUBLE) AS credit_total,
         CAST(sum(CASE WHEN NOT is_credit THEN CAST(amount AS DECIMAL(20,2)) ELSE 0 END) AS DOUBLE) AS debit_total,
         count(*) FILTER (WHERE is_credit) AS n_credit,
         count(*) FILTER (WHERE NOT is_credit) AS n_debit
  FROM h GROUP BY loan_id, month
),
per_month AS (
  SELECT loan_id, count(*) AS months,
         avg(credit_total - debit_total) AS net_mean,
         stddev_samp(credit_total - debit_total) AS net_sd,
         avg(credit_total / greatest(1.0, debit_total)) AS ier,
         stddev_samp(CASE WHEN n_debit > 0 THEN debit_total END) AS spend_sd,
         count(*) FILTER (WHERE n_debit > 0) AS debit_months,
         avg(CASE WHEN n_credit > 0 THEN credit_total END) AS credit_month_mean
  FROM monthly GROUP BY loan_id
),
per_row AS (
  SELECT loan_id, count(*) AS n_txns,
         regr_slope(balance, CAST(date - DATE '1970-01-01' AS DOUBLE)) AS slope,
         count(*) FILTER (WHERE coalesce(contains(k_symbol, 'SANKC'), false)) AS penalties,
         count(*) FILTER (WHERE balance < 0) AS negative_rows,
         arg_min(balance, (date, txn_id)) AS first_balance,
         arg_max(balance, (date, txn_id)) AS last_balance,
         CAST(sum(CASE WHEN is_credit THEN CAST(amount AS DECIMAL(20,2)) END) AS DOUBLE) AS total_credit
  FROM h GROUP BY loan_id
),
salary AS (
  SELECT loan_id, quantile_cont(amount, 0.5) AS inferred_salary
  FROM h WHERE is_credit AND amount >= 2000 GROUP BY loan_id
),
sal_stats AS (
  SELECT h.loan_id, count(*) AS salary_like, avg(amount) AS salary_mean,
         stddev_samp(amount) AS salary_sd, count(DISTINCT month) AS salary_months
  FROM h JOIN salary s ON s.loan_id = h.loan_id
  WHERE h.is_credit AND s.inferred_salary > 0
    AND h.amount >= 0.8 * s.inferred_salary AND h.amount <= 1.2 * s.inferred_salary
  GROUP BY h.loan_id
),
f AS (
  SELECT l.loan_id, l.account_id, l.loan_date, l.label,
         coalesce(r.n_txns, 0) AS n,
         coalesce(m.months, 0) AS months,
         coalesce(s.inferred_salary, 0.0) AS sal,
         coalesce(ss.salary_like, 0) AS like_n,
         r.*, m.*, ss.*
  FROM loans l
  LEFT JOIN per_row r ON r.loan_id = l.loan_id
  LEFT JOIN per_month m ON m.loan_id = l.loan_id
  LEFT JOIN salary s ON s.loan_id = l.loan_id
  LEFT JOIN sal_stats ss ON ss.loan_id = l.loan_id
),
g AS (
  SELECT loan_id, account_id, loan_date, n AS n_txns, label,
    CASE WHEN n = 0 THEN 0.0 WHEN months = 1 THEN 1.0
         WHEN abs(net_mean) > 1 THEN net_sd / abs(net_mean) ELSE net_sd END AS cash_flow_stability,
    CASE WHEN n < 2 THEN 0.0 ELSE coalesce(slope, 0.0) END AS balance_trend,
    CASE WHEN n = 0 THEN 1.0 ELSE ier END AS income_expense_ratio,
    CASE WHEN coalesce(debit_months, 0) < 2 THEN 0.0 ELSE spend_sd END AS spending_volatility,
    100.0 - least(50.0, 15.0 * coalesce(penalties, 0)) - least(30.0, 5.0 * coalesce(negative_rows, 0)) AS payment_discipline,
    CASE WHEN sal <= 0 OR months = 0 THEN 0.0 ELSE coalesce(salary_months, 0) / months END AS salary_regularity,
    CASE WHEN like_n < 2 THEN 0.0 ELSE salary_sd / salary_mean END AS income_consistency,
    CASE WHEN sal > 0 AND like_n > 0 THEN salary_mean WHEN sal > 0 THEN sal
         ELSE coalesce(credit_month_mean, 0.0) END AS monthly_income,
    CASE WHEN n < 2 OR coalesce(total_credit, 0.0) = 0 THEN 0.0
         ELSE greatest(-1.0, least(1.0, (last_balance - first_balance) / total_credit)) END AS savings_ratio
  FROM f
)
SELECT loan_id, account_id, loan_date, n_txns,
  cash_flow_stability, balance_trend, income_expense_ratio, spending_volatility, payment_discipline,
  salary_regularity, income_consistency, monthly_income, savings_ratio,
  0.25 * payment_discipline
  + 0.15 * greatest(0.0, least(100.0, 50.0 * (2.0 - cash_flow_stability)))
  + 0.15 * greatest(0.0, least(100.0, 50.0 * income_expense_ratio))
  + 0.15 * 100.0 * salary_regularity
  + 0.15 * 50.0 * (savings_ratio + 1.0)
  + 0.05 * greatest(0.0, least(100.0, 50.0 + balance_trend / 10.0))
  + 0.05 * greatest(0.0, least(100.0, 100.0 * (1.0 - spending_volatility / greatest(100.0, monthly_income))))
  + 0.05 * greatest(0.0, least(100.0, 100.0 * (1.0 - income_consistency))) AS financial_stability_index,
  CAST(label AS INT) AS label
FROM g
WHERE n_txns >= 3
