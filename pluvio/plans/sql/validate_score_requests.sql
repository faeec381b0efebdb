WITH known AS (SELECT DISTINCT Location FROM observations)
SELECT r.request_id,
  k.Location IS NULL AS unknown_station,
  NOT coalesce(regexp_full_match(r.Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(r.Date, '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
  coalesce((WindGustDir IS NOT NULL AND WindGustDir NOT IN ('N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW')) OR (WindDir9am IS NOT NULL AND WindDir9am NOT IN ('N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW')) OR (WindDir3pm IS NOT NULL AND WindDir3pm NOT IN ('N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW')), false) AS bad_wind,
  coalesce(r.RainToday IS NOT NULL AND r.RainToday NOT IN ('Yes', 'No'), false) AS bad_rain_today,
  CAST(CAST((MinTemp_degC IS NULL OR isnan(MinTemp_degC)) AS INTEGER) + CAST((MaxTemp_degC IS NULL OR isnan(MaxTemp_degC)) AS INTEGER) + CAST((RainfallToday_mm IS NULL OR isnan(RainfallToday_mm)) AS INTEGER) + CAST((Evaporation_mm IS NULL OR isnan(Evaporation_mm)) AS INTEGER) + CAST((Sunshine_h IS NULL OR isnan(Sunshine_h)) AS INTEGER) + CAST((WindGustSpeed_kmh IS NULL OR isnan(WindGustSpeed_kmh)) AS INTEGER) + CAST((WindSpeed9am_kmh IS NULL OR isnan(WindSpeed9am_kmh)) AS INTEGER) + CAST((WindSpeed3pm_kmh IS NULL OR isnan(WindSpeed3pm_kmh)) AS INTEGER) + CAST((Humidity9am_pct IS NULL OR isnan(Humidity9am_pct)) AS INTEGER) + CAST((Humidity3pm_pct IS NULL OR isnan(Humidity3pm_pct)) AS INTEGER) + CAST((Pressure9am_hPa IS NULL OR isnan(Pressure9am_hPa)) AS INTEGER) + CAST((Pressure3pm_hPa IS NULL OR isnan(Pressure3pm_hPa)) AS INTEGER) + CAST((Cloud9am_oktas IS NULL OR isnan(Cloud9am_oktas)) AS INTEGER) + CAST((Cloud3pm_oktas IS NULL OR isnan(Cloud3pm_oktas)) AS INTEGER) + CAST((Temp9am_degC IS NULL OR isnan(Temp9am_degC)) AS INTEGER) + CAST((Temp3pm_degC IS NULL OR isnan(Temp3pm_degC)) AS INTEGER) AS INTEGER) AS missing_measurements,
  count(*) OVER (PARTITION BY r.request_id) > 1 AS repeated
FROM score_requests r LEFT JOIN known k ON r.Location = k.Location
