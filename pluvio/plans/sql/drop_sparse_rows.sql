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
)
SELECT Location, Date, CAST(non_missing AS INTEGER) AS non_missing FROM counted WHERE non_missing >= 12
