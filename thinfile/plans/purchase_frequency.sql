-- Orders per month of each borrower's shopping history.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
a AS (SELECT borrower_id, count(*) AS orders,
             (epoch_us(max(purchased_at)) - epoch_us(min(purchased_at))) / 86400000000.0 AS span_days
      FROM o GROUP BY borrower_id)
SELECT borrower_id, orders, span_days, orders / greatest(1.0, span_days / 30.44) AS purchase_frequency FROM a
