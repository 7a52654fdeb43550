-- Score of each identity-document check and whether it verifies.
WITH a AS (
  SELECT attempt_id, borrower_id, lower(document_type) AS t,
         upper(regexp_replace(document_number, '\s', '', 'g')) AS num,
         length(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_len,
         (epoch_us(ts) - epoch_us(CAST(dob AS TIMESTAMPTZ))) / 86400000000.0 / 365.25 AS age,
         dob, has_selfie
  FROM kyc_attempts
),
b AS (
  SELECT *, coalesce(t IN ('aadhaar', 'pan', 'voter_id', 'passport', 'driving_license'), false) AS known_type FROM a
),
c AS (
  SELECT *,
    known_type AND coalesce(CASE t
      WHEN 'aadhaar' THEN regexp_full_match(num, '[0-9]{12}')
      WHEN 'pan' THEN regexp_full_match(num, '[A-Z]{5}[0-9]{4}[A-Z]')
      WHEN 'voter_id' THEN regexp_full_match(num, '[A-Z]{3}[0-9]{7}')
      WHEN 'passport' THEN regexp_full_match(num, '[A-Z][0-9]{7}')
      WHEN 'driving_license' THEN regexp_full_match(num, '[A-Z]{2}[0-9]{13}') END, false) AS number_ok,
    known_type AND coalesce(name_len BETWEEN 2 AND 100, false) AS name_ok,
    known_type AND coalesce(dob IS NOT NULL AND age >= 18 AND age <= 100, false) AS age_ok,
    known_type AND coalesce(has_selfie, false) AS selfie
  FROM b
)
SELECT attempt_id, borrower_id, known_type, number_ok, name_ok, age_ok,
  CAST((CASE WHEN known_type THEN 15 ELSE 0 END) + (CASE WHEN number_ok THEN 25 ELSE 0 END)
   + (CASE WHEN name_ok THEN 15 ELSE 0 END) + (CASE WHEN age_ok THEN 15 ELSE 0 END)
   + (CASE WHEN selfie THEN 10 ELSE 0 END) + (CASE WHEN number_ok AND name_ok AND age_ok THEN 20 ELSE 0 END) AS INT) AS score,
  (CASE WHEN known_type THEN 15 ELSE 0 END) + (CASE WHEN number_ok THEN 25 ELSE 0 END)
   + (CASE WHEN name_ok THEN 15 ELSE 0 END) + (CASE WHEN age_ok THEN 15 ELSE 0 END)
   + (CASE WHEN selfie THEN 10 ELSE 0 END) + (CASE WHEN number_ok AND name_ok AND age_ok THEN 20 ELSE 0 END) >= 70 AS verified
FROM c
