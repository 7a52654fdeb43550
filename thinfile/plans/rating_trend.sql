-- Mean rating of a business and later-half minus earlier-half mean.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM merchant_reviews),
o AS (
  SELECT borrower_id, coalesce(rating, 0.0) AS rt,
         row_number() OVER (PARTITION BY borrower_id ORDER BY coalesce(review_date, DATE '1970-01-01'), review_id) - 1 AS rk,
         count(*) OVER (PARTITION BY borrower_id) AS n
  FROM r
)
SELECT borrower_id, count(*) AS reviews, avg(rt) AS mean_rating,
       CASE WHEN count(*) < 4 THEN 0.0
            ELSE avg(rt) FILTER (WHERE rk >= floor(n / 2)) - avg(rt) FILTER (WHERE rk < floor(n / 2)) END AS trend
FROM o GROUP BY borrower_id
