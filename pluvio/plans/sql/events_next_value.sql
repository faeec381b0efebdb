WITH clean AS (
  SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM events
)
SELECT event_id, user_id, ts, v AS value,
  CASE WHEN user_id IS NULL THEN NULL ELSE
    LEAD(v) OVER (PARTITION BY user_id
                  ORDER BY ts ASC NULLS LAST, event_id ASC NULLS LAST, event_type ASC NULLS LAST,
                           v ASC NULLS LAST, props ASC NULLS LAST)
  END AS next_value
FROM clean
