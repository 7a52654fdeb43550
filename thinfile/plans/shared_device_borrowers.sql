-- Devices used for identity checks by two or more borrowers.
SELECT device, count(DISTINCT borrower_id) AS borrowers, count(*) AS attempts, min(ts) AS first_seen, max(ts) AS last_seen
FROM kyc_attempts GROUP BY device HAVING count(DISTINCT borrower_id) >= 2
