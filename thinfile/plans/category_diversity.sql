-- Distinct lower-cased, non-empty shopping categories per borrower, at least 1.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT borrower_id, greatest(1, count(DISTINCT CASE WHEN lower(category) <> '' THEN lower(category) END)) AS category_diversity
FROM o GROUP BY borrower_id
