WITH cells AS (
  UNPIVOT (
    SELECT Location,
      CAST(Date IS NULL AS INTEGER) AS "Date_z", 0 AS "Date_q",
      CAST(Location IS NULL AS INTEGER) AS "Location_z", 0 AS "Location_q",
      CAST(MinTemp IS NULL AS INTEGER) AS "MinTemp_z", CAST(coalesce(isnan(MinTemp), false) AS INTEGER) AS "MinTemp_q",
      CAST(MaxTemp IS NULL AS INTEGER) AS "MaxTemp_z", CAST(coalesce(isnan(MaxTemp), false) AS INTEGER) AS "MaxTemp_q",
      CAST(Rainfall IS NULL AS INTEGER) AS "Rainfall_z", CAST(coalesce(isnan(Rainfall), false) AS INTEGER) AS "Rainfall_q",
      CAST(Evaporation IS NULL AS INTEGER) AS "Evaporation_z", CAST(coalesce(isnan(Evaporation), false) AS INTEGER) AS "Evaporation_q",
      CAST(Sunshine IS NULL AS INTEGER) AS "Sunshine_z", CAST(coalesce(isnan(Sunshine), false) AS INTEGER) AS "Sunshine_q",
      CAST(WindGustSpeed IS NULL AS INTEGER) AS "WindGustSpeed_z", CAST(coalesce(isnan(WindGustSpeed), false) AS INTEGER) AS "WindGustSpeed_q",
      CAST(WindSpeed9am IS NULL AS INTEGER) AS "WindSpeed9am_z", CAST(coalesce(isnan(WindSpeed9am), false) AS INTEGER) AS "WindSpeed9am_q",
      CAST(WindSpeed3pm IS NULL AS INTEGER) AS "WindSpeed3pm_z", CAST(coalesce(isnan(WindSpeed3pm), false) AS INTEGER) AS "WindSpeed3pm_q",
      CAST(Humidity9am IS NULL AS INTEGER) AS "Humidity9am_z", CAST(coalesce(isnan(Humidity9am), false) AS INTEGER) AS "Humidity9am_q",
      CAST(Humidity3pm IS NULL AS INTEGER) AS "Humidity3pm_z", CAST(coalesce(isnan(Humidity3pm), false) AS INTEGER) AS "Humidity3pm_q",
      CAST(Pressure9am IS NULL AS INTEGER) AS "Pressure9am_z", CAST(coalesce(isnan(Pressure9am), false) AS INTEGER) AS "Pressure9am_q",
      CAST(Pressure3pm IS NULL AS INTEGER) AS "Pressure3pm_z", CAST(coalesce(isnan(Pressure3pm), false) AS INTEGER) AS "Pressure3pm_q",
      CAST(Cloud9am IS NULL AS INTEGER) AS "Cloud9am_z", CAST(coalesce(isnan(Cloud9am), false) AS INTEGER) AS "Cloud9am_q",
      CAST(Cloud3pm IS NULL AS INTEGER) AS "Cloud3pm_z", CAST(coalesce(isnan(Cloud3pm), false) AS INTEGER) AS "Cloud3pm_q",
      CAST(Temp9am IS NULL AS INTEGER) AS "Temp9am_z", CAST(coalesce(isnan(Temp9am), false) AS INTEGER) AS "Temp9am_q",
      CAST(Temp3pm IS NULL AS INTEGER) AS "Temp3pm_z", CAST(coalesce(isnan(Temp3pm), false) AS INTEGER) AS "Temp3pm_q",
      CAST(WindGustDir IS NULL AS INTEGER) AS "WindGustDir_z", 0 AS "WindGustDir_q",
      CAST(WindDir9am IS NULL AS INTEGER) AS "WindDir9am_z", 0 AS "WindDir9am_q",
      CAST(WindDir3pm IS NULL AS INTEGER) AS "WindDir3pm_z", 0 AS "WindDir3pm_q",
      CAST(RainToday IS NULL AS INTEGER) AS "RainToday_z", 0 AS "RainToday_q",
      CAST(RainTomorrow IS NULL AS INTEGER) AS "RainTomorrow_z", 0 AS "RainTomorrow_q"
    FROM observations
  ) ON COLUMNS(* EXCLUDE (Location)) INTO NAME cell VALUE flag
)
SELECT Location, column_name, n_rows, nulls, nans, (nulls + nans) / n_rows AS missing_share
FROM (
  SELECT Location, regexp_replace(cell, '_[zq]$', '') AS column_name,
    CAST(sum(CASE WHEN cell LIKE '%\_z' ESCAPE '\' THEN flag ELSE 0 END) AS BIGINT) AS nulls,
    CAST(sum(CASE WHEN cell LIKE '%\_q' ESCAPE '\' THEN flag ELSE 0 END) AS BIGINT) AS nans
  FROM cells GROUP BY Location, column_name
) c
JOIN (SELECT Location, CAST(count(*) AS BIGINT) AS n_rows FROM observations GROUP BY Location) t USING (Location)
