-- Daily payment-activity flags per borrower, with hourly bursts that may
-- cross midnight counted on the day of the burst's last event.
WITH e AS (SELECT DISTINCT ON (event_id) *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM pay_events),
daily AS (
  SELECT borrower_id, day, count(*) AS events,
         coalesce(sum(amount) FILTER (WHERE status = 'success' AND direction = 'in'), 0.0) AS in_total,
         coalesce(sum(amount) FILTER (WHERE status = 'success' AND direction = 'out'), 0.0) AS out_total,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         max(amount) AS max_amount
  FROM e GROUP BY borrower_id, day
),
payee AS (
  SELECT borrower_id, day, max(c) AS payee_max FROM (
    SELECT borrower_id, day, payee, count(*) AS c FROM e WHERE status = 'failed' AND payee IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
),
w AS (
  SELECT borrower_id, day,
         count(*) OVER (PARTITION BY borrower_id ORDER BY ts RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW) AS n,
         sum(amount) OVER (PARTITION BY borrower_id ORDER BY ts RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW) AS t
  FROM e
),
burst AS (SELECT DISTINCT borrower_id, day FROM w WHERE n >= 5 AND t > 400000),
f AS (
  SELECT d.*, failed / CAST(events AS DOUBLE) AS failure_rate,
    list_filter([
      CASE WHEN events > 12 THEN 'HIGH_COUNT' END,
      CASE WHEN events > 20 THEN 'CRITICAL_COUNT' END,
      CASE WHEN in_total > 0 AND out_total > 0 AND least(in_total, out_total) / greatest(in_total, out_total) > 0.85 THEN 'IN_OUT_MATCH' END,
      CASE WHEN failed / CAST(events AS DOUBLE) > 0.08 THEN 'HIGH_FAILURE' END,
      CASE WHEN coalesce(p.payee_max, 0) >= 3 THEN 'PAYEE_FAILURES' END,
      CASE WHEN max_amount > 560000 THEN 'LARGE_AMOUNT' END,
      CASE WHEN b.borrower_id IS NOT NULL THEN 'BURST' END
    ], lambda x: x IS NOT NULL) AS fl
  FROM daily d LEFT JOIN payee p USING (borrower_id, day) LEFT JOIN burst b USING (borrower_id, day)
)
SELECT borrower_id, day, events, in_total, out_total, failure_rate, list_sort(fl) AS flags
FROM f WHERE len(fl) > 0
