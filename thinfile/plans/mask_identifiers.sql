-- Masked and hashed identity numbers and tax ids per identity check.
WITH a AS (
  SELECT attempt_id, document_type,
         regexp_replace(document_number, '\s', '', 'g') AS n,
         upper(regexp_replace(pan, '\s', '', 'g')) AS p
  FROM kyc_attempts
)
SELECT attempt_id,
  CASE WHEN n IS NULL THEN NULL
       WHEN document_type = 'aadhaar' AND length(n) = 12 THEN 'XXXX-XXXX-' || right(n, 4)
       WHEN length(n) > 4 THEN left(n, 2) || repeat('X', length(n) - 4) || right(n, 2)
       ELSE 'XXXX' END AS number_masked,
  CASE WHEN n IS NOT NULL THEN sha256(upper(n)) END AS number_hash,
  CASE WHEN p IS NULL OR p = '' THEN 'none' ELSE left(p, 2) || '***' || right(p, 1) END AS pan_audit,
  CASE WHEN coalesce(regexp_full_match(p, '[A-Z]{5}[0-9]{4}[A-Z]'), false) THEN left(p, 2) || 'XXXXXX' || right(p, 2) END AS pan_masked,
  CASE WHEN coalesce(regexp_full_match(p, '[A-Z]{5}[0-9]{4}[A-Z]'), false) THEN sha256(p) END AS pan_hash
FROM a
