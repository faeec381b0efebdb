WITH compass(point, degrees) AS (
  VALUES ('N', 0.0), ('NNE', 22.5), ('NE', 45.0), ('ENE', 67.5), ('E', 90.0), ('ESE', 112.5),
         ('SE', 135.0), ('SSE', 157.5), ('S', 180.0), ('SSW', 202.5), ('SW', 225.0), ('WSW', 247.5),
         ('W', 270.0), ('WNW', 292.5), ('NW', 315.0), ('NNW', 337.5)
)
SELECT r.request_id,
  sin(g.degrees * (pi() / 180)) AS WindGustDir_sin, cos(g.degrees * (pi() / 180)) AS WindGustDir_cos,
  sin(a.degrees * (pi() / 180)) AS WindDir9am_sin, cos(a.degrees * (pi() / 180)) AS WindDir9am_cos,
  sin(p.degrees * (pi() / 180)) AS WindDir3pm_sin, cos(p.degrees * (pi() / 180)) AS WindDir3pm_cos
FROM score_requests r
LEFT JOIN compass g ON r.WindGustDir = g.point
LEFT JOIN compass a ON r.WindDir9am = a.point
LEFT JOIN compass p ON r.WindDir3pm = p.point
