-- Questionnaire checks of submitted requests, in order: present, 15 long,
-- every answer an integer 0-3 after trimming.
WITH s AS (SELECT write_id, borrower_id, answers FROM loan_requests WHERE kind = 'submit'),
c AS (
  SELECT *, list_filter(range(coalesce(len(answers), 0)), lambda i: NOT coalesce(
           regexp_full_match(trim(answers[i + 1]), '[+-]?[0-9]{1,9}') AND TRY_CAST(trim(answers[i + 1]) AS INT) BETWEEN 0 AND 3, false)) AS bad
  FROM s
)
SELECT write_id, borrower_id,
  answers IS NOT NULL AND len(answers) = 15 AND len(bad) = 0 AS valid,
  CASE WHEN answers IS NULL THEN 'missing' WHEN len(answers) <> 15 THEN 'length' WHEN len(bad) > 0 THEN 'value' END AS reason,
  CASE WHEN answers IS NOT NULL AND len(answers) = 15 AND len(bad) > 0 THEN CAST(bad[1] AS INT) END AS bad_index,
  CASE WHEN answers IS NOT NULL AND len(answers) = 15 AND len(bad) = 0 THEN list_transform(answers, lambda x: CAST(trim(x) AS INT)) END AS answers_int
FROM c
