WITH st AS (SELECT * FROM imputer_state WHERE model_version = 'rain-2022-01'),
req AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN month(try_strptime(Date, '%Y-%m-%d')) END AS INTEGER) AS Month
  FROM score_requests
),
sm AS (SELECT Location, Month, max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'station_month' GROUP BY Location, Month),
mm AS (SELECT Month, max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'month' GROUP BY Month),
gg AS (SELECT max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'global')
SELECT r.request_id,
  coalesce(r.WindGustDir, sm."WindGustDir", mm."WindGustDir", gg."WindGustDir") AS WindGustDir,
  coalesce(r.WindDir9am, sm."WindDir9am", mm."WindDir9am", gg."WindDir9am") AS WindDir9am,
  coalesce(r.WindDir3pm, sm."WindDir3pm", mm."WindDir3pm", gg."WindDir3pm") AS WindDir3pm,
  coalesce(r.RainToday, sm."RainToday", mm."RainToday", gg."RainToday") AS RainToday
FROM req r LEFT JOIN sm ON r.Location = sm.Location AND r.Month = sm.Month LEFT JOIN mm ON r.Month = mm.Month LEFT JOIN gg ON TRUE
