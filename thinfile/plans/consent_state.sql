-- Current consent per borrower and each of the three sources: the latest
-- grant, and a revoke only when it comes after that grant.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM consent_log),
known AS (SELECT * FROM ev WHERE source_id IN ('ecommerce', 'merchantRatings', 'behaviour')),
red AS (
  SELECT borrower_id, source_id,
         max(CASE WHEN type = 'CONSENT_GRANTED' THEN (ts, event_id) END) AS g,
         max(CASE WHEN type = 'CONSENT_REVOKED' THEN (ts, event_id) END) AS r
  FROM known GROUP BY borrower_id, source_id
),
grid AS (
  SELECT b.borrower_id, s.source_id
  FROM (SELECT DISTINCT borrower_id FROM ev) b,
       (SELECT unnest(['ecommerce', 'merchantRatings', 'behaviour']) AS source_id) s
)
SELECT grid.borrower_id, grid.source_id,
       coalesce(g IS NOT NULL AND NOT (r IS NOT NULL AND r > g), false) AS consented,
       g[1] AS granted_at,
       CASE WHEN g IS NOT NULL AND r IS NOT NULL AND r > g THEN r[1] END AS revoked_at
FROM grid LEFT JOIN red USING (borrower_id, source_id)
