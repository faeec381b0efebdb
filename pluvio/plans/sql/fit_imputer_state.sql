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
