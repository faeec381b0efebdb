WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
st AS (SELECT * FROM (
SELECT column_name, 'station_month' AS level, CAST(Location AS VARCHAR) AS Location, CAST(Month AS INTEGER) AS Month, median_value AS num_value, CAST(NULL AS VARCHAR) AS cat_value
FROM (
WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
long AS (
  UNPIVOT (SELECT Location, Month,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END AS "MinTemp (°C)",
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END AS "MaxTemp (°C)",
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END AS "RainfallToday (mm)",
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END AS "Evaporation (mm)",
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END AS "Sunshine (h)",
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END AS "WindGustSpeed (km/h)",
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END AS "WindSpeed9am (km/h)",
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END AS "WindSpeed3pm (km/h)",
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END AS "Humidity9am (%)",
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END AS "Humidity3pm (%)",
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END AS "Pressure9am (hPa)",
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END AS "Pressure3pm (hPa)",
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END AS "Cloud9am (oktas)",
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END AS "Cloud3pm (oktas)",
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END AS "Temp9am (°C)",
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END AS "Temp3pm (°C)"
    FROM prepared)
  ON COLUMNS(* EXCLUDE (Location, Month)) INTO NAME column_name VALUE v
),
sm_groups AS (SELECT DISTINCT Location, Month FROM prepared WHERE Month IS NOT NULL),
m_groups AS (SELECT DISTINCT Month FROM prepared WHERE Month IS NOT NULL),
names(column_name) AS (VALUES ('MinTemp (°C)'), ('MaxTemp (°C)'), ('RainfallToday (mm)'), ('Evaporation (mm)'), ('Sunshine (h)'), ('WindGustSpeed (km/h)'), ('WindSpeed9am (km/h)'), ('WindSpeed3pm (km/h)'), ('Humidity9am (%)'), ('Humidity3pm (%)'), ('Pressure9am (hPa)'), ('Pressure3pm (hPa)'), ('Cloud9am (oktas)'), ('Cloud3pm (oktas)'), ('Temp9am (°C)'), ('Temp3pm (°C)')),
med AS (SELECT column_name, Location, Month, median(v) AS median_value FROM long WHERE Month IS NOT NULL GROUP BY ALL)
SELECT n.column_name, g.Location, g.Month, m.median_value
FROM sm_groups g CROSS JOIN names n
LEFT JOIN med m ON m.column_name = n.column_name AND m.Location = g.Location AND m.Month = g.Month
) q_station_month_medians
UNION ALL
SELECT column_name, 'month' AS level, CAST(NULL AS VARCHAR) AS Location, CAST(Month AS INTEGER) AS Month, median_value AS num_value, CAST(NULL AS VARCHAR) AS cat_value
FROM (
WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
long AS (
  UNPIVOT (SELECT Location, Month,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END AS "MinTemp (°C)",
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END AS "MaxTemp (°C)",
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END AS "RainfallToday (mm)",
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END AS "Evaporation (mm)",
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END AS "Sunshine (h)",
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END AS "WindGustSpeed (km/h)",
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END AS "WindSpeed9am (km/h)",
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END AS "WindSpeed3pm (km/h)",
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END AS "Humidity9am (%)",
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END AS "Humidity3pm (%)",
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END AS "Pressure9am (hPa)",
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END AS "Pressure3pm (hPa)",
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END AS "Cloud9am (oktas)",
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END AS "Cloud3pm (oktas)",
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END AS "Temp9am (°C)",
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END AS "Temp3pm (°C)"
    FROM prepared)
  ON COLUMNS(* EXCLUDE (Location, Month)) INTO NAME column_name VALUE v
),
sm_groups AS (SELECT DISTINCT Location, Month FROM prepared WHERE Month IS NOT NULL),
m_groups AS (SELECT DISTINCT Month FROM prepared WHERE Month IS NOT NULL),
names(column_name) AS (VALUES ('MinTemp (°C)'), ('MaxTemp (°C)'), ('RainfallToday (mm)'), ('Evaporation (mm)'), ('Sunshine (h)'), ('WindGustSpeed (km/h)'), ('WindSpeed9am (km/h)'), ('WindSpeed3pm (km/h)'), ('Humidity9am (%)'), ('Humidity3pm (%)'), ('Pressure9am (hPa)'), ('Pressure3pm (hPa)'), ('Cloud9am (oktas)'), ('Cloud3pm (oktas)'), ('Temp9am (°C)'), ('Temp3pm (°C)')),
med AS (SELECT column_name, Month, median(v) AS median_value FROM long WHERE Month IS NOT NULL GROUP BY ALL)
SELECT n.column_name, g.Month, m.median_value
FROM m_groups g CROSS JOIN names n
LEFT JOIN med m ON m.column_name = n.column_name AND m.Month = g.Month
) q_month_medians
UNION ALL
SELECT column_name, 'global' AS level, CAST(NULL AS VARCHAR) AS Location, CAST(NULL AS INTEGER) AS Month, median_value AS num_value, CAST(NULL AS VARCHAR) AS cat_value
FROM (
WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
long AS (
  UNPIVOT (SELECT Location, Month,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END AS "MinTemp (°C)",
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END AS "MaxTemp (°C)",
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END AS "RainfallToday (mm)",
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END AS "Evaporation (mm)",
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END AS "Sunshine (h)",
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END AS "WindGustSpeed (km/h)",
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END AS "WindSpeed9am (km/h)",
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END AS "WindSpeed3pm (km/h)",
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END AS "Humidity9am (%)",
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END AS "Humidity3pm (%)",
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END AS "Pressure9am (hPa)",
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END AS "Pressure3pm (hPa)",
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END AS "Cloud9am (oktas)",
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END AS "Cloud3pm (oktas)",
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END AS "Temp9am (°C)",
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END AS "Temp3pm (°C)"
    FROM prepared)
  ON COLUMNS(* EXCLUDE (Location, Month)) INTO NAME column_name VALUE v
)
SELECT column_name, median(v) AS median_value FROM long GROUP BY column_name
) q_global_medians
UNION ALL
SELECT column_name, 'station_month' AS level, CAST(Location AS VARCHAR) AS Location, CAST(Month AS INTEGER) AS Month, CAST(NULL AS DOUBLE) AS num_value, mode_value AS cat_value
FROM (
WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
clong AS (
  UNPIVOT (SELECT Location, Month, WindGustDir AS "WindGustDir", WindDir9am AS "WindDir9am", WindDir3pm AS "WindDir3pm", RainToday AS "RainToday" FROM prepared)
  ON COLUMNS(* EXCLUDE (Location, Month)) INTO NAME column_name VALUE v
),
sm_groups AS (SELECT DISTINCT Location, Month FROM prepared WHERE Month IS NOT NULL),
m_groups AS (SELECT DISTINCT Month FROM prepared WHERE Month IS NOT NULL),
names(column_name) AS (VALUES ('MinTemp (°C)'), ('MaxTemp (°C)'), ('RainfallToday (mm)'), ('Evaporation (mm)'), ('Sunshine (h)'), ('WindGustSpeed (km/h)'), ('WindSpeed9am (km/h)'), ('WindSpeed3pm (km/h)'), ('Humidity9am (%)'), ('Humidity3pm (%)'), ('Pressure9am (hPa)'), ('Pressure3pm (hPa)'), ('Cloud9am (oktas)'), ('Cloud3pm (oktas)'), ('Temp9am (°C)'), ('Temp3pm (°C)')),
cnames(column_name) AS (VALUES ('WindGustDir'), ('WindDir9am'), ('WindDir3pm'), ('RainToday')),
cnt AS (SELECT column_name, Location, Month, v, count(*) AS n FROM clong WHERE Month IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY column_name, Location, Month ORDER BY n DESC, v ASC) AS r FROM cnt)
SELECT n.column_name, g.Location, g.Month, b.v AS mode_value
FROM sm_groups g CROSS JOIN cnames n
LEFT JOIN best b ON b.column_name = n.column_name AND b.Location = g.Location AND b.Month = g.Month AND b.r = 1
) q_station_month_modes
UNION ALL
SELECT column_name, 'month' AS level, CAST(NULL AS VARCHAR) AS Location, CAST(Month AS INTEGER) AS Month, CAST(NULL AS DOUBLE) AS num_value, mode_value AS cat_value
FROM (
WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
clong AS (
  UNPIVOT (SELECT Location, Month, WindGustDir AS "WindGustDir", WindDir9am AS "WindDir9am", WindDir3pm AS "WindDir3pm", RainToday AS "RainToday" FROM prepared)
  ON COLUMNS(* EXCLUDE (Location, Month)) INTO NAME column_name VALUE v
),
sm_groups AS (SELECT DISTINCT Location, Month FROM prepared WHERE Month IS NOT NULL),
m_groups AS (SELECT DISTINCT Month FROM prepared WHERE Month IS NOT NULL),
names(column_name) AS (VALUES ('MinTemp (°C)'), ('MaxTemp (°C)'), ('RainfallToday (mm)'), ('Evaporation (mm)'), ('Sunshine (h)'), ('WindGustSpeed (km/h)'), ('WindSpeed9am (km/h)'), ('WindSpeed3pm (km/h)'), ('Humidity9am (%)'), ('Humidity3pm (%)'), ('Pressure9am (hPa)'), ('Pressure3pm (hPa)'), ('Cloud9am (oktas)'), ('Cloud3pm (oktas)'), ('Temp9am (°C)'), ('Temp3pm (°C)')),
cnames(column_name) AS (VALUES ('WindGustDir'), ('WindDir9am'), ('WindDir3pm'), ('RainToday')),
cnt AS (SELECT column_name, Month, v, count(*) AS n FROM clong WHERE Month IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY column_name, Month ORDER BY n DESC, v ASC) AS r FROM cnt)
SELECT n.column_name, g.Month, b.v AS mode_value
FROM m_groups g CROSS JOIN cnames n
LEFT JOIN best b ON b.column_name = n.column_name AND b.Month = g.Month AND b.r = 1
) q_month_modes
UNION ALL
SELECT column_name, 'global' AS level, CAST(NULL AS VARCHAR) AS Location, CAST(NULL AS INTEGER) AS Month, CAST(NULL AS DOUBLE) AS num_value, mode_value AS cat_value
FROM (
WITH nx AS (
  SELECT o.*, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month,
    LEAD(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END) OVER w AS RainfallTomorrow,
    LEAD(CAST(Date AS DATE)) OVER w AS next_date,
    LEAD(TRUE) OVER w AS has_next
  FROM observations o
  WINDOW w AS (PARTITION BY Location ORDER BY
      CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END ASC NULLS LAST,
      CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END ASC NULLS LAST,
      CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END ASC NULLS LAST,
      WindGustDir ASC NULLS LAST,
      CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END ASC NULLS LAST,
      WindDir9am ASC NULLS LAST,
      WindDir3pm ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END ASC NULLS LAST,
      CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END ASC NULLS LAST,
      CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END ASC NULLS LAST,
      CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END ASC NULLS LAST,
      CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END ASC NULLS LAST,
      CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END ASC NULLS LAST,
      CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END ASC NULLS LAST,
      CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END ASC NULLS LAST,
      CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END ASC NULLS LAST,
      CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END ASC NULLS LAST,
      RainToday ASC NULLS LAST,
      RainTomorrow ASC NULLS LAST)
),
counted AS (
  SELECT *, CAST(Date IS NOT NULL AS INTEGER) +
      CAST(Location IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END IS NOT NULL AS INTEGER) +
      CAST(WindGustDir IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindGustSpeed) THEN NULL ELSE WindGustSpeed END IS NOT NULL AS INTEGER) +
      CAST(WindDir9am IS NOT NULL AS INTEGER) +
      CAST(WindDir3pm IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed9am) THEN NULL ELSE WindSpeed9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(WindSpeed3pm) THEN NULL ELSE WindSpeed3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity9am) THEN NULL ELSE Humidity9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure9am) THEN NULL ELSE Pressure9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud9am) THEN NULL ELSE Cloud9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Cloud3pm) THEN NULL ELSE Cloud3pm END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp9am) THEN NULL ELSE Temp9am END IS NOT NULL AS INTEGER) +
      CAST(CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END IS NOT NULL AS INTEGER) +
      CAST(RainToday IS NOT NULL AS INTEGER) +
      CAST(RainTomorrow IS NOT NULL AS INTEGER) +
      CAST(RainfallTomorrow IS NOT NULL AS INTEGER) + CAST(Month IS NOT NULL AS INTEGER) AS non_missing
  FROM nx
),
prepared AS (
  SELECT * FROM counted
  WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport') AND non_missing >= 12
    AND RainTomorrow IS NOT NULL AND RainfallTomorrow IS NOT NULL
),
clong AS (
  UNPIVOT (SELECT Location, Month, WindGustDir AS "WindGustDir", WindDir9am AS "WindDir9am", WindDir3pm AS "WindDir3pm", RainToday AS "RainToday" FROM prepared)
  ON COLUMNS(* EXCLUDE (Location, Month)) INTO NAME column_name VALUE v
),
cnt AS (SELECT column_name, v, count(*) AS n FROM clong GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v ASC) AS r FROM cnt)
SELECT column_name, v AS mode_value FROM best WHERE r = 1
) q_global_modes
) fitted),
sm AS (SELECT Location, Month, max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'station_month' GROUP BY Location, Month),
mm AS (SELECT Month, max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'month' GROUP BY Month),
gg AS (SELECT max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'global')
SELECT 'MinTemp (°C)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MinTemp) THEN NULL ELSE p.MinTemp END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MinTemp) THEN NULL ELSE p.MinTemp END IS NULL AND sm."MinTemp (°C)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MinTemp) THEN NULL ELSE p.MinTemp END IS NULL AND sm."MinTemp (°C)" IS NULL AND mm."MinTemp (°C)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MinTemp) THEN NULL ELSE p.MinTemp END IS NULL AND sm."MinTemp (°C)" IS NULL AND mm."MinTemp (°C)" IS NULL AND gg."MinTemp (°C)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MinTemp) THEN NULL ELSE p.MinTemp END IS NULL AND sm."MinTemp (°C)" IS NULL AND mm."MinTemp (°C)" IS NULL AND gg."MinTemp (°C)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'MaxTemp (°C)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MaxTemp) THEN NULL ELSE p.MaxTemp END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MaxTemp) THEN NULL ELSE p.MaxTemp END IS NULL AND sm."MaxTemp (°C)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MaxTemp) THEN NULL ELSE p.MaxTemp END IS NULL AND sm."MaxTemp (°C)" IS NULL AND mm."MaxTemp (°C)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MaxTemp) THEN NULL ELSE p.MaxTemp END IS NULL AND sm."MaxTemp (°C)" IS NULL AND mm."MaxTemp (°C)" IS NULL AND gg."MaxTemp (°C)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.MaxTemp) THEN NULL ELSE p.MaxTemp END IS NULL AND sm."MaxTemp (°C)" IS NULL AND mm."MaxTemp (°C)" IS NULL AND gg."MaxTemp (°C)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'RainfallToday (mm)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Rainfall) THEN NULL ELSE p.Rainfall END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Rainfall) THEN NULL ELSE p.Rainfall END IS NULL AND sm."RainfallToday (mm)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Rainfall) THEN NULL ELSE p.Rainfall END IS NULL AND sm."RainfallToday (mm)" IS NULL AND mm."RainfallToday (mm)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Rainfall) THEN NULL ELSE p.Rainfall END IS NULL AND sm."RainfallToday (mm)" IS NULL AND mm."RainfallToday (mm)" IS NULL AND gg."RainfallToday (mm)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Rainfall) THEN NULL ELSE p.Rainfall END IS NULL AND sm."RainfallToday (mm)" IS NULL AND mm."RainfallToday (mm)" IS NULL AND gg."RainfallToday (mm)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Evaporation (mm)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Evaporation) THEN NULL ELSE p.Evaporation END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Evaporation) THEN NULL ELSE p.Evaporation END IS NULL AND sm."Evaporation (mm)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Evaporation) THEN NULL ELSE p.Evaporation END IS NULL AND sm."Evaporation (mm)" IS NULL AND mm."Evaporation (mm)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Evaporation) THEN NULL ELSE p.Evaporation END IS NULL AND sm."Evaporation (mm)" IS NULL AND mm."Evaporation (mm)" IS NULL AND gg."Evaporation (mm)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Evaporation) THEN NULL ELSE p.Evaporation END IS NULL AND sm."Evaporation (mm)" IS NULL AND mm."Evaporation (mm)" IS NULL AND gg."Evaporation (mm)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Sunshine (h)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Sunshine) THEN NULL ELSE p.Sunshine END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Sunshine) THEN NULL ELSE p.Sunshine END IS NULL AND sm."Sunshine (h)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Sunshine) THEN NULL ELSE p.Sunshine END IS NULL AND sm."Sunshine (h)" IS NULL AND mm."Sunshine (h)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Sunshine) THEN NULL ELSE p.Sunshine END IS NULL AND sm."Sunshine (h)" IS NULL AND mm."Sunshine (h)" IS NULL AND gg."Sunshine (h)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Sunshine) THEN NULL ELSE p.Sunshine END IS NULL AND sm."Sunshine (h)" IS NULL AND mm."Sunshine (h)" IS NULL AND gg."Sunshine (h)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'WindGustSpeed (km/h)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindGustSpeed) THEN NULL ELSE p.WindGustSpeed END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindGustSpeed) THEN NULL ELSE p.WindGustSpeed END IS NULL AND sm."WindGustSpeed (km/h)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindGustSpeed) THEN NULL ELSE p.WindGustSpeed END IS NULL AND sm."WindGustSpeed (km/h)" IS NULL AND mm."WindGustSpeed (km/h)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindGustSpeed) THEN NULL ELSE p.WindGustSpeed END IS NULL AND sm."WindGustSpeed (km/h)" IS NULL AND mm."WindGustSpeed (km/h)" IS NULL AND gg."WindGustSpeed (km/h)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindGustSpeed) THEN NULL ELSE p.WindGustSpeed END IS NULL AND sm."WindGustSpeed (km/h)" IS NULL AND mm."WindGustSpeed (km/h)" IS NULL AND gg."WindGustSpeed (km/h)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'WindSpeed9am (km/h)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed9am) THEN NULL ELSE p.WindSpeed9am END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed9am) THEN NULL ELSE p.WindSpeed9am END IS NULL AND sm."WindSpeed9am (km/h)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed9am) THEN NULL ELSE p.WindSpeed9am END IS NULL AND sm."WindSpeed9am (km/h)" IS NULL AND mm."WindSpeed9am (km/h)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed9am) THEN NULL ELSE p.WindSpeed9am END IS NULL AND sm."WindSpeed9am (km/h)" IS NULL AND mm."WindSpeed9am (km/h)" IS NULL AND gg."WindSpeed9am (km/h)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed9am) THEN NULL ELSE p.WindSpeed9am END IS NULL AND sm."WindSpeed9am (km/h)" IS NULL AND mm."WindSpeed9am (km/h)" IS NULL AND gg."WindSpeed9am (km/h)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'WindSpeed3pm (km/h)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed3pm) THEN NULL ELSE p.WindSpeed3pm END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed3pm) THEN NULL ELSE p.WindSpeed3pm END IS NULL AND sm."WindSpeed3pm (km/h)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed3pm) THEN NULL ELSE p.WindSpeed3pm END IS NULL AND sm."WindSpeed3pm (km/h)" IS NULL AND mm."WindSpeed3pm (km/h)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed3pm) THEN NULL ELSE p.WindSpeed3pm END IS NULL AND sm."WindSpeed3pm (km/h)" IS NULL AND mm."WindSpeed3pm (km/h)" IS NULL AND gg."WindSpeed3pm (km/h)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.WindSpeed3pm) THEN NULL ELSE p.WindSpeed3pm END IS NULL AND sm."WindSpeed3pm (km/h)" IS NULL AND mm."WindSpeed3pm (km/h)" IS NULL AND gg."WindSpeed3pm (km/h)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Humidity9am (%)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity9am) THEN NULL ELSE p.Humidity9am END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity9am) THEN NULL ELSE p.Humidity9am END IS NULL AND sm."Humidity9am (%)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity9am) THEN NULL ELSE p.Humidity9am END IS NULL AND sm."Humidity9am (%)" IS NULL AND mm."Humidity9am (%)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity9am) THEN NULL ELSE p.Humidity9am END IS NULL AND sm."Humidity9am (%)" IS NULL AND mm."Humidity9am (%)" IS NULL AND gg."Humidity9am (%)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity9am) THEN NULL ELSE p.Humidity9am END IS NULL AND sm."Humidity9am (%)" IS NULL AND mm."Humidity9am (%)" IS NULL AND gg."Humidity9am (%)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Humidity3pm (%)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity3pm) THEN NULL ELSE p.Humidity3pm END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity3pm) THEN NULL ELSE p.Humidity3pm END IS NULL AND sm."Humidity3pm (%)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity3pm) THEN NULL ELSE p.Humidity3pm END IS NULL AND sm."Humidity3pm (%)" IS NULL AND mm."Humidity3pm (%)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity3pm) THEN NULL ELSE p.Humidity3pm END IS NULL AND sm."Humidity3pm (%)" IS NULL AND mm."Humidity3pm (%)" IS NULL AND gg."Humidity3pm (%)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Humidity3pm) THEN NULL ELSE p.Humidity3pm END IS NULL AND sm."Humidity3pm (%)" IS NULL AND mm."Humidity3pm (%)" IS NULL AND gg."Humidity3pm (%)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Pressure9am (hPa)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure9am) THEN NULL ELSE p.Pressure9am END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure9am) THEN NULL ELSE p.Pressure9am END IS NULL AND sm."Pressure9am (hPa)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure9am) THEN NULL ELSE p.Pressure9am END IS NULL AND sm."Pressure9am (hPa)" IS NULL AND mm."Pressure9am (hPa)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure9am) THEN NULL ELSE p.Pressure9am END IS NULL AND sm."Pressure9am (hPa)" IS NULL AND mm."Pressure9am (hPa)" IS NULL AND gg."Pressure9am (hPa)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure9am) THEN NULL ELSE p.Pressure9am END IS NULL AND sm."Pressure9am (hPa)" IS NULL AND mm."Pressure9am (hPa)" IS NULL AND gg."Pressure9am (hPa)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Pressure3pm (hPa)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure3pm) THEN NULL ELSE p.Pressure3pm END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure3pm) THEN NULL ELSE p.Pressure3pm END IS NULL AND sm."Pressure3pm (hPa)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure3pm) THEN NULL ELSE p.Pressure3pm END IS NULL AND sm."Pressure3pm (hPa)" IS NULL AND mm."Pressure3pm (hPa)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure3pm) THEN NULL ELSE p.Pressure3pm END IS NULL AND sm."Pressure3pm (hPa)" IS NULL AND mm."Pressure3pm (hPa)" IS NULL AND gg."Pressure3pm (hPa)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Pressure3pm) THEN NULL ELSE p.Pressure3pm END IS NULL AND sm."Pressure3pm (hPa)" IS NULL AND mm."Pressure3pm (hPa)" IS NULL AND gg."Pressure3pm (hPa)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Cloud9am (oktas)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud9am) THEN NULL ELSE p.Cloud9am END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud9am) THEN NULL ELSE p.Cloud9am END IS NULL AND sm."Cloud9am (oktas)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud9am) THEN NULL ELSE p.Cloud9am END IS NULL AND sm."Cloud9am (oktas)" IS NULL AND mm."Cloud9am (oktas)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud9am) THEN NULL ELSE p.Cloud9am END IS NULL AND sm."Cloud9am (oktas)" IS NULL AND mm."Cloud9am (oktas)" IS NULL AND gg."Cloud9am (oktas)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud9am) THEN NULL ELSE p.Cloud9am END IS NULL AND sm."Cloud9am (oktas)" IS NULL AND mm."Cloud9am (oktas)" IS NULL AND gg."Cloud9am (oktas)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Cloud3pm (oktas)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud3pm) THEN NULL ELSE p.Cloud3pm END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud3pm) THEN NULL ELSE p.Cloud3pm END IS NULL AND sm."Cloud3pm (oktas)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud3pm) THEN NULL ELSE p.Cloud3pm END IS NULL AND sm."Cloud3pm (oktas)" IS NULL AND mm."Cloud3pm (oktas)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud3pm) THEN NULL ELSE p.Cloud3pm END IS NULL AND sm."Cloud3pm (oktas)" IS NULL AND mm."Cloud3pm (oktas)" IS NULL AND gg."Cloud3pm (oktas)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Cloud3pm) THEN NULL ELSE p.Cloud3pm END IS NULL AND sm."Cloud3pm (oktas)" IS NULL AND mm."Cloud3pm (oktas)" IS NULL AND gg."Cloud3pm (oktas)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Temp9am (°C)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp9am) THEN NULL ELSE p.Temp9am END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp9am) THEN NULL ELSE p.Temp9am END IS NULL AND sm."Temp9am (°C)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp9am) THEN NULL ELSE p.Temp9am END IS NULL AND sm."Temp9am (°C)" IS NULL AND mm."Temp9am (°C)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp9am) THEN NULL ELSE p.Temp9am END IS NULL AND sm."Temp9am (°C)" IS NULL AND mm."Temp9am (°C)" IS NULL AND gg."Temp9am (°C)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp9am) THEN NULL ELSE p.Temp9am END IS NULL AND sm."Temp9am (°C)" IS NULL AND mm."Temp9am (°C)" IS NULL AND gg."Temp9am (°C)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'Temp3pm (°C)' AS column_name,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp3pm) THEN NULL ELSE p.Temp3pm END IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp3pm) THEN NULL ELSE p.Temp3pm END IS NULL AND sm."Temp3pm (°C)" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp3pm) THEN NULL ELSE p.Temp3pm END IS NULL AND sm."Temp3pm (°C)" IS NULL AND mm."Temp3pm (°C)" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp3pm) THEN NULL ELSE p.Temp3pm END IS NULL AND sm."Temp3pm (°C)" IS NULL AND mm."Temp3pm (°C)" IS NULL AND gg."Temp3pm (°C)" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(p.Temp3pm) THEN NULL ELSE p.Temp3pm END IS NULL AND sm."Temp3pm (°C)" IS NULL AND mm."Temp3pm (°C)" IS NULL AND gg."Temp3pm (°C)" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'WindGustDir' AS column_name,
  CAST(count(*) FILTER (WHERE p.WindGustDir IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE p.WindGustDir IS NULL AND sm."WindGustDir" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE p.WindGustDir IS NULL AND sm."WindGustDir" IS NULL AND mm."WindGustDir" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE p.WindGustDir IS NULL AND sm."WindGustDir" IS NULL AND mm."WindGustDir" IS NULL AND gg."WindGustDir" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE p.WindGustDir IS NULL AND sm."WindGustDir" IS NULL AND mm."WindGustDir" IS NULL AND gg."WindGustDir" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'WindDir9am' AS column_name,
  CAST(count(*) FILTER (WHERE p.WindDir9am IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE p.WindDir9am IS NULL AND sm."WindDir9am" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE p.WindDir9am IS NULL AND sm."WindDir9am" IS NULL AND mm."WindDir9am" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE p.WindDir9am IS NULL AND sm."WindDir9am" IS NULL AND mm."WindDir9am" IS NULL AND gg."WindDir9am" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE p.WindDir9am IS NULL AND sm."WindDir9am" IS NULL AND mm."WindDir9am" IS NULL AND gg."WindDir9am" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'WindDir3pm' AS column_name,
  CAST(count(*) FILTER (WHERE p.WindDir3pm IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE p.WindDir3pm IS NULL AND sm."WindDir3pm" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE p.WindDir3pm IS NULL AND sm."WindDir3pm" IS NULL AND mm."WindDir3pm" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE p.WindDir3pm IS NULL AND sm."WindDir3pm" IS NULL AND mm."WindDir3pm" IS NULL AND gg."WindDir3pm" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE p.WindDir3pm IS NULL AND sm."WindDir3pm" IS NULL AND mm."WindDir3pm" IS NULL AND gg."WindDir3pm" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
UNION ALL
SELECT 'RainToday' AS column_name,
  CAST(count(*) FILTER (WHERE p.RainToday IS NOT NULL) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE p.RainToday IS NULL AND sm."RainToday" IS NOT NULL) AS BIGINT) AS filled_station_month,
  CAST(count(*) FILTER (WHERE p.RainToday IS NULL AND sm."RainToday" IS NULL AND mm."RainToday" IS NOT NULL) AS BIGINT) AS filled_month,
  CAST(count(*) FILTER (WHERE p.RainToday IS NULL AND sm."RainToday" IS NULL AND mm."RainToday" IS NULL AND gg."RainToday" IS NOT NULL) AS BIGINT) AS filled_global,
  CAST(count(*) FILTER (WHERE p.RainToday IS NULL AND sm."RainToday" IS NULL AND mm."RainToday" IS NULL AND gg."RainToday" IS NULL) AS BIGINT) AS unfilled
FROM prepared p
LEFT JOIN sm ON p.Location = sm.Location AND p.Month = sm.Month
LEFT JOIN mm ON p.Month = mm.Month
LEFT JOIN gg ON TRUE
