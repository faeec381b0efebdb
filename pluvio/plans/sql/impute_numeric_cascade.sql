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
  coalesce(CASE WHEN isnan(r.MinTemp_degC) THEN NULL ELSE r.MinTemp_degC END, sm."MinTemp (°C)", mm."MinTemp (°C)", gg."MinTemp (°C)") AS MinTemp_degC,
  coalesce(CASE WHEN isnan(r.MaxTemp_degC) THEN NULL ELSE r.MaxTemp_degC END, sm."MaxTemp (°C)", mm."MaxTemp (°C)", gg."MaxTemp (°C)") AS MaxTemp_degC,
  coalesce(CASE WHEN isnan(r.RainfallToday_mm) THEN NULL ELSE r.RainfallToday_mm END, sm."RainfallToday (mm)", mm."RainfallToday (mm)", gg."RainfallToday (mm)") AS RainfallToday_mm,
  coalesce(CASE WHEN isnan(r.Evaporation_mm) THEN NULL ELSE r.Evaporation_mm END, sm."Evaporation (mm)", mm."Evaporation (mm)", gg."Evaporation (mm)") AS Evaporation_mm,
  coalesce(CASE WHEN isnan(r.Sunshine_h) THEN NULL ELSE r.Sunshine_h END, sm."Sunshine (h)", mm."Sunshine (h)", gg."Sunshine (h)") AS Sunshine_h,
  coalesce(CASE WHEN isnan(r.WindGustSpeed_kmh) THEN NULL ELSE r.WindGustSpeed_kmh END, sm."WindGustSpeed (km/h)", mm."WindGustSpeed (km/h)", gg."WindGustSpeed (km/h)") AS WindGustSpeed_kmh,
  coalesce(CASE WHEN isnan(r.WindSpeed9am_kmh) THEN NULL ELSE r.WindSpeed9am_kmh END, sm."WindSpeed9am (km/h)", mm."WindSpeed9am (km/h)", gg."WindSpeed9am (km/h)") AS WindSpeed9am_kmh,
  coalesce(CASE WHEN isnan(r.WindSpeed3pm_kmh) THEN NULL ELSE r.WindSpeed3pm_kmh END, sm."WindSpeed3pm (km/h)", mm."WindSpeed3pm (km/h)", gg."WindSpeed3pm (km/h)") AS WindSpeed3pm_kmh,
  coalesce(CASE WHEN isnan(r.Humidity9am_pct) THEN NULL ELSE r.Humidity9am_pct END, sm."Humidity9am (%)", mm."Humidity9am (%)", gg."Humidity9am (%)") AS Humidity9am_pct,
  coalesce(CASE WHEN isnan(r.Humidity3pm_pct) THEN NULL ELSE r.Humidity3pm_pct END, sm."Humidity3pm (%)", mm."Humidity3pm (%)", gg."Humidity3pm (%)") AS Humidity3pm_pct,
  coalesce(CASE WHEN isnan(r.Pressure9am_hPa) THEN NULL ELSE r.Pressure9am_hPa END, sm."Pressure9am (hPa)", mm."Pressure9am (hPa)", gg."Pressure9am (hPa)") AS Pressure9am_hPa,
  coalesce(CASE WHEN isnan(r.Pressure3pm_hPa) THEN NULL ELSE r.Pressure3pm_hPa END, sm."Pressure3pm (hPa)", mm."Pressure3pm (hPa)", gg."Pressure3pm (hPa)") AS Pressure3pm_hPa,
  coalesce(CASE WHEN isnan(r.Cloud9am_oktas) THEN NULL ELSE r.Cloud9am_oktas END, sm."Cloud9am (oktas)", mm."Cloud9am (oktas)", gg."Cloud9am (oktas)") AS Cloud9am_oktas,
  coalesce(CASE WHEN isnan(r.Cloud3pm_oktas) THEN NULL ELSE r.Cloud3pm_oktas END, sm."Cloud3pm (oktas)", mm."Cloud3pm (oktas)", gg."Cloud3pm (oktas)") AS Cloud3pm_oktas,
  coalesce(CASE WHEN isnan(r.Temp9am_degC) THEN NULL ELSE r.Temp9am_degC END, sm."Temp9am (°C)", mm."Temp9am (°C)", gg."Temp9am (°C)") AS Temp9am_degC,
  coalesce(CASE WHEN isnan(r.Temp3pm_degC) THEN NULL ELSE r.Temp3pm_degC END, sm."Temp3pm (°C)", mm."Temp3pm (°C)", gg."Temp3pm (°C)") AS Temp3pm_degC
FROM req r LEFT JOIN sm ON r.Location = sm.Location AND r.Month = sm.Month LEFT JOIN mm ON r.Month = mm.Month LEFT JOIN gg ON TRUE
