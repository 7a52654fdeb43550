-- Application store after replaying the write log in (written_at, write_id) order.
WITH first_submit AS (
  SELECT borrower_id, min((written_at, write_id)) AS fs FROM loan_requests WHERE kind = 'submit' GROUP BY borrower_id
),
acc AS (
  SELECT w.* FROM loan_requests w LEFT JOIN first_submit f USING (borrower_id)
  WHERE w.kind = 'submit'
     OR (w.kind = 'status' AND coalesce(w.status IN ('Approve', 'Review', 'Reject', 'Verify'), false)
         AND f.fs IS NOT NULL AND (w.written_at, w.write_id) > f.fs)
),
agg AS (
  SELECT borrower_id,
         max(CASE WHEN kind = 'submit' THEN (written_at, write_id, name, is_business) END) AS sub,
         arg_max(CASE WHEN kind = 'submit' THEN 'Review' ELSE status END, (written_at, write_id)) AS status,
         max(written_at) AS updated_at,
         count(*) AS accepted_writes
  FROM acc GROUP BY borrower_id
)
SELECT borrower_id, sub[3] AS name, sub[4] AS is_business, sub[1] AS submitted_at, status, updated_at,
       CASE WHEN sub[4] THEN 150000.0 ELSE 35000.0 END AS loan_amount, accepted_writes
FROM agg WHERE sub IS NOT NULL
