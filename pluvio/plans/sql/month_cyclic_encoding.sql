WITH m AS (
  SELECT request_id,
    CAST(CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN month(try_strptime(Date, '%Y-%m-%d')) END AS INTEGER) AS Month
  FROM score_requests
)
SELECT request_id, Month,
  sin(Month * (2 * pi() / 12)) AS Month_sin,
  cos(Month * (2 * pi() / 12)) AS Month_cos
FROM m
