WITH clean AS (
  SELECT *,
    CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END AS rain
  FROM observations
)
SELECT Location, Date, rain AS Rainfall,
  LEAD(rain) OVER (
    PARTITION BY Location
    ORDER BY CAST(Date AS DATE) ASC NULLS LAST,
      CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END ASC NULLS LAST,
      CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END ASC NULLS LAST,
      rain ASC NULLS LAST,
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
      RainTomorrow ASC NULLS LAST
  ) AS RainfallTomorrow
FROM clean
