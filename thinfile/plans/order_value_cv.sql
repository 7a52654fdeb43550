-- Coefficient of variation of each borrower's positive order amounts.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT borrower_id,
       CASE WHEN count(*) FILTER (WHERE amount > 0) < 2 THEN 0.0
            ELSE stddev_pop(amount) FILTER (WHERE amount > 0) / avg(amount) FILTER (WHERE amount > 0) END AS order_value_cv
FROM o GROUP BY borrower_id
