WITH o AS (
  SELECT o_custkey, CAST(month(o_orderdate) AS INTEGER) AS order_month,
    CASE WHEN isnan(o_totalprice) THEN NULL ELSE o_totalprice END AS price
  FROM orders
)
SELECT 'customer_month' AS level, o_custkey, order_month, median(price) AS median_price
FROM o WHERE o_custkey IS NOT NULL AND order_month IS NOT NULL GROUP BY o_custkey, order_month
UNION ALL
SELECT 'month', NULL, order_month, median(price) FROM o WHERE order_month IS NOT NULL GROUP BY order_month
UNION ALL
SELECT 'global', NULL, NULL, median(price) FROM o
