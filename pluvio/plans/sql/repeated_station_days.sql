WITH per_version AS (
  SELECT Location, Date, count(*) AS n
  FROM observations
  WHERE Date IS NOT NULL
  GROUP BY Date, Location, MinTemp, MaxTemp, Rainfall, Evaporation, Sunshine, WindGustDir, WindGustSpeed, WindDir9am, WindDir3pm, WindSpeed9am, WindSpeed3pm, Humidity9am, Humidity3pm, Pressure9am, Pressure3pm, Cloud9am, Cloud3pm, Temp9am, Temp3pm, RainToday, RainTomorrow
)
SELECT Location, Date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS versions,
  count(*) > 1 AS conflicting
FROM per_version
GROUP BY Location, Date
HAVING sum(n) > 1
