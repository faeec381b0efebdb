SELECT request_id, any_value(received_at) AS received_at, any_value(Date) AS Date,
  any_value(Location) AS Location, CAST(count(*) AS BIGINT) AS copies
FROM score_requests
GROUP BY request_id
