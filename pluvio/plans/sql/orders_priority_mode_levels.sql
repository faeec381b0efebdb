WITH o AS (
  SELECT o_custkey, CAST(month(o_orderdate) AS INTEGER) AS order_month, o_orderpriority AS v
  FROM orders
),
cm AS (
  SELECT o_custkey, order_month, v, count(*) AS n FROM o
  WHERE o_custkey IS NOT NULL AND order_month IS NOT NULL AND v IS NOT NULL
  GROUP BY o_custkey, order_month, v
),
cm_best AS (
  SELECT o_custkey, order_month, v, row_number() OVER (PARTITION BY o_custkey, order_month ORDER BY n DESC, v ASC) AS r FROM cm
),
cm_groups AS (SELECT DISTINCT o_custkey, order_month FROM o WHERE o_custkey IS NOT NULL AND order_month IS NOT NULL),
m AS (
  SELECT order_month, v, count(*) AS n FROM o WHERE order_month IS NOT NULL AND v IS NOT NULL GROUP BY order_month, v
),
m_best AS (SELECT order_month, v, row_number() OVER (PARTITION BY order_month ORDER BY n DESC, v ASC) AS r FROM m),
m_groups AS (SELECT DISTINCT order_month FROM o WHERE order_month IS NOT NULL),
g AS (SELECT v, count(*) AS n FROM o WHERE v IS NOT NULL GROUP BY v),
g_best AS (SELECT v FROM g ORDER BY n DESC, v ASC LIMIT 1)
SELECT 'customer_month' AS level, k.o_custkey, k.order_month, b.v AS mode_priority
FROM cm_groups k LEFT JOIN cm_best b ON b.o_custkey = k.o_custkey AND b.order_month = k.order_month AND b.r = 1
UNION ALL
SELECT 'month', NULL, k.order_month, b.v FROM m_groups k LEFT JOIN m_best b ON b.order_month = k.order_month AND b.r = 1
UNION ALL
SELECT 'global', NULL, NULL, (SELECT v FROM g_best)
