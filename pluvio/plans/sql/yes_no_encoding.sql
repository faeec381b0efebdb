SELECT request_id,
  CAST(CASE WHEN RainToday = 'Yes' THEN 1 WHEN RainToday = 'No' THEN 0 END AS INTEGER) AS rain_today
FROM score_requests
