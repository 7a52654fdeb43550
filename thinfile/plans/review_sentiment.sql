-- Lexicon sentiment of each review over its distinct all-letter tokens.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM merchant_reviews),
tok AS (
  SELECT review_id, borrower_id, text,
         list_distinct(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: regexp_full_match(x, '[a-z]+'))) AS t
  FROM r
),
c AS (
  SELECT review_id, borrower_id,
    CASE WHEN text IS NULL OR text = '' THEN 0 ELSE len(list_intersect(t, ['good', 'great', 'excellent', 'amazing', 'awesome', 'best', 'love',
      'wonderful', 'fantastic', 'perfect', 'nice', 'friendly', 'helpful', 'clean', 'fresh', 'recommend', 'outstanding', 'superb', 'delicious',
      'quality', 'professional', 'reliable', 'impressive', 'satisfied', 'pleasant', 'comfortable', 'beautiful', 'fast', 'quick', 'efficient'])) END AS positives,
    CASE WHEN text IS NULL OR text = '' THEN 0 ELSE len(list_intersect(t, ['bad', 'terrible', 'awful', 'worst', 'horrible', 'poor', 'rude',
      'slow', 'dirty', 'cold', 'stale', 'overpriced', 'disappointing', 'disgusting', 'mediocre', 'unprofessional', 'broken', 'wrong',
      'complaint', 'refund', 'waste', 'never', 'avoid', 'scam', 'fraud', 'fake', 'liar', 'cheated', 'ripoff', 'overcharged', 'unacceptable'])) END AS negatives
  FROM tok
)
SELECT review_id, borrower_id, CAST(positives AS INT) AS positives, CAST(negatives AS INT) AS negatives,
       CASE WHEN positives + negatives = 0 THEN 0.0 ELSE (positives - negatives) / CAST(positives + negatives AS DOUBLE) END AS sentiment
FROM c
