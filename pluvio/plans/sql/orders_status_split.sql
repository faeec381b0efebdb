WITH cnt AS (SELECT o_orderstatus AS cls, count(*) AS c FROM orders GROUP BY o_orderstatus),
tot AS (SELECT sum(c) AS n, sum(c) - CAST(ceil(sum(c) / 5) AS BIGINT) AS keep FROM cnt),
base AS (
  SELECT cls, c, (c * keep) // n AS kept0, (c * keep) % n AS rem, keep FROM cnt, tot
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, cls ASC NULLS LAST) AS r,
    keep - sum(kept0) OVER () AS leftover
  FROM base
),
q AS (SELECT cls, c, kept0 + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS kept FROM ranked)
SELECT 'train' AS split, cls AS o_orderstatus, CAST(kept AS BIGINT) AS n_rows FROM q WHERE kept > 0
UNION ALL
SELECT 'test', cls, CAST(c - kept AS BIGINT) FROM q WHERE c - kept > 0
