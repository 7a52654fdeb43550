-- Payment amounts scored against their channel's successful-event baseline.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM pay_events),
b AS (SELECT channel, avg(amount) AS m, stddev_pop(amount) AS sd FROM e WHERE status = 'success' AND channel IS NOT NULL GROUP BY channel),
z AS (
  SELECT e.event_id, e.borrower_id, e.channel, e.amount,
         (e.amount - b.m) / CASE WHEN b.sd = 0 THEN 1.0 ELSE b.sd END AS z
  FROM e LEFT JOIN b ON b.channel = e.channel
)
SELECT event_id, borrower_id, channel, amount, z,
       CAST(coalesce((z > 1)::INT + (z > 2)::INT + (z > 3)::INT, 0) AS INT) AS bucket,
       coalesce(z > 2.5, false) AS anomalous
FROM z
