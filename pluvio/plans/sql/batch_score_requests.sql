WITH st AS (SELECT * FROM imputer_state WHERE model_version = 'rain-2022-01'),
req AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN month(try_strptime(Date, '%Y-%m-%d')) END AS INTEGER) AS Month
  FROM score_requests
),
sm AS (SELECT Location, Month, max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'station_month' GROUP BY Location, Month),
mm AS (SELECT Month, max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'month' GROUP BY Month),
gg AS (SELECT max(CASE WHEN column_name = 'MinTemp (°C)' THEN num_value END) AS "MinTemp (°C)", max(CASE WHEN column_name = 'MaxTemp (°C)' THEN num_value END) AS "MaxTemp (°C)", max(CASE WHEN column_name = 'RainfallToday (mm)' THEN num_value END) AS "RainfallToday (mm)", max(CASE WHEN column_name = 'Evaporation (mm)' THEN num_value END) AS "Evaporation (mm)", max(CASE WHEN column_name = 'Sunshine (h)' THEN num_value END) AS "Sunshine (h)", max(CASE WHEN column_name = 'WindGustSpeed (km/h)' THEN num_value END) AS "WindGustSpeed (km/h)", max(CASE WHEN column_name = 'WindSpeed9am (km/h)' THEN num_value END) AS "WindSpeed9am (km/h)", max(CASE WHEN column_name = 'WindSpeed3pm (km/h)' THEN num_value END) AS "WindSpeed3pm (km/h)", max(CASE WHEN column_name = 'Humidity9am (%)' THEN num_value END) AS "Humidity9am (%)", max(CASE WHEN column_name = 'Humidity3pm (%)' THEN num_value END) AS "Humidity3pm (%)", max(CASE WHEN column_name = 'Pressure9am (hPa)' THEN num_value END) AS "Pressure9am (hPa)", max(CASE WHEN column_name = 'Pressure3pm (hPa)' THEN num_value END) AS "Pressure3pm (hPa)", max(CASE WHEN column_name = 'Cloud9am (oktas)' THEN num_value END) AS "Cloud9am (oktas)", max(CASE WHEN column_name = 'Cloud3pm (oktas)' THEN num_value END) AS "Cloud3pm (oktas)", max(CASE WHEN column_name = 'Temp9am (°C)' THEN num_value END) AS "Temp9am (°C)", max(CASE WHEN column_name = 'Temp3pm (°C)' THEN num_value END) AS "Temp3pm (°C)", max(CASE WHEN column_name = 'WindGustDir' THEN cat_value END) AS "WindGustDir", max(CASE WHEN column_name = 'WindDir9am' THEN cat_value END) AS "WindDir9am", max(CASE WHEN column_name = 'WindDir3pm' THEN cat_value END) AS "WindDir3pm", max(CASE WHEN column_name = 'RainToday' THEN cat_value END) AS "RainToday" FROM st WHERE level = 'global'),
compass AS (SELECT c.point, c.degrees FROM (SELECT unnest(compass) AS c FROM model_runs WHERE model_version = 'rain-2022-01')),
filled AS (
  SELECT r.*,
    coalesce(CASE WHEN isnan(r.MinTemp_degC) THEN NULL ELSE r.MinTemp_degC END, sm."MinTemp (°C)", mm."MinTemp (°C)", gg."MinTemp (°C)") AS f_MinTemp_degC,
    coalesce(CASE WHEN isnan(r.MaxTemp_degC) THEN NULL ELSE r.MaxTemp_degC END, sm."MaxTemp (°C)", mm."MaxTemp (°C)", gg."MaxTemp (°C)") AS f_MaxTemp_degC,
    coalesce(CASE WHEN isnan(r.RainfallToday_mm) THEN NULL ELSE r.RainfallToday_mm END, sm."RainfallToday (mm)", mm."RainfallToday (mm)", gg."RainfallToday (mm)") AS f_RainfallToday_mm,
    coalesce(CASE WHEN isnan(r.Evaporation_mm) THEN NULL ELSE r.Evaporation_mm END, sm."Evaporation (mm)", mm."Evaporation (mm)", gg."Evaporation (mm)") AS f_Evaporation_mm,
    coalesce(CASE WHEN isnan(r.Sunshine_h) THEN NULL ELSE r.Sunshine_h END, sm."Sunshine (h)", mm."Sunshine (h)", gg."Sunshine (h)") AS f_Sunshine_h,
    coalesce(CASE WHEN isnan(r.WindGustSpeed_kmh) THEN NULL ELSE r.WindGustSpeed_kmh END, sm."WindGustSpeed (km/h)", mm."WindGustSpeed (km/h)", gg."WindGustSpeed (km/h)") AS f_WindGustSpeed_kmh,
    coalesce(CASE WHEN isnan(r.WindSpeed9am_kmh) THEN NULL ELSE r.WindSpeed9am_kmh END, sm."WindSpeed9am (km/h)", mm."WindSpeed9am (km/h)", gg."WindSpeed9am (km/h)") AS f_WindSpeed9am_kmh,
    coalesce(CASE WHEN isnan(r.WindSpeed3pm_kmh) THEN NULL ELSE r.WindSpeed3pm_kmh END, sm."WindSpeed3pm (km/h)", mm."WindSpeed3pm (km/h)", gg."WindSpeed3pm (km/h)") AS f_WindSpeed3pm_kmh,
    coalesce(CASE WHEN isnan(r.Humidity9am_pct) THEN NULL ELSE r.Humidity9am_pct END, sm."Humidity9am (%)", mm."Humidity9am (%)", gg."Humidity9am (%)") AS f_Humidity9am_pct,
    coalesce(CASE WHEN isnan(r.Humidity3pm_pct) THEN NULL ELSE r.Humidity3pm_pct END, sm."Humidity3pm (%)", mm."Humidity3pm (%)", gg."Humidity3pm (%)") AS f_Humidity3pm_pct,
    coalesce(CASE WHEN isnan(r.Pressure9am_hPa) THEN NULL ELSE r.Pressure9am_hPa END, sm."Pressure9am (hPa)", mm."Pressure9am (hPa)", gg."Pressure9am (hPa)") AS f_Pressure9am_hPa,
    coalesce(CASE WHEN isnan(r.Pressure3pm_hPa) THEN NULL ELSE r.Pressure3pm_hPa END, sm."Pressure3pm (hPa)", mm."Pressure3pm (hPa)", gg."Pressure3pm (hPa)") AS f_Pressure3pm_hPa,
    coalesce(CASE WHEN isnan(r.Cloud9am_oktas) THEN NULL ELSE r.Cloud9am_oktas END, sm."Cloud9am (oktas)", mm."Cloud9am (oktas)", gg."Cloud9am (oktas)") AS f_Cloud9am_oktas,
    coalesce(CASE WHEN isnan(r.Cloud3pm_oktas) THEN NULL ELSE r.Cloud3pm_oktas END, sm."Cloud3pm (oktas)", mm."Cloud3pm (oktas)", gg."Cloud3pm (oktas)") AS f_Cloud3pm_oktas,
    coalesce(CASE WHEN isnan(r.Temp9am_degC) THEN NULL ELSE r.Temp9am_degC END, sm."Temp9am (°C)", mm."Temp9am (°C)", gg."Temp9am (°C)") AS f_Temp9am_degC,
    coalesce(CASE WHEN isnan(r.Temp3pm_degC) THEN NULL ELSE r.Temp3pm_degC END, sm."Temp3pm (°C)", mm."Temp3pm (°C)", gg."Temp3pm (°C)") AS f_Temp3pm_degC,
    coalesce(r.WindGustDir, sm."WindGustDir", mm."WindGustDir", gg."WindGustDir") AS f_WindGustDir,
    coalesce(r.WindDir9am, sm."WindDir9am", mm."WindDir9am", gg."WindDir9am") AS f_WindDir9am,
    coalesce(r.WindDir3pm, sm."WindDir3pm", mm."WindDir3pm", gg."WindDir3pm") AS f_WindDir3pm,
    coalesce(r.RainToday, sm."RainToday", mm."RainToday", gg."RainToday") AS f_RainToday
  FROM req r LEFT JOIN sm ON r.Location = sm.Location AND r.Month = sm.Month LEFT JOIN mm ON r.Month = mm.Month LEFT JOIN gg ON TRUE
),
feats AS (SELECT *, [f_MinTemp_degC, f_MaxTemp_degC, f_RainfallToday_mm, f_Evaporation_mm, f_Sunshine_h, f_WindGustSpeed_kmh, f_WindSpeed9am_kmh, f_WindSpeed3pm_kmh, f_Humidity9am_pct, f_Humidity3pm_pct, f_Pressure9am_hPa, f_Pressure3pm_hPa, f_Cloud9am_oktas, f_Cloud3pm_oktas, f_Temp9am_degC, f_Temp3pm_degC, CAST(CASE f_RainToday WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS DOUBLE), sin((SELECT degrees FROM compass WHERE point = f_WindGustDir) * (pi() / 180)), cos((SELECT degrees FROM compass WHERE point = f_WindGustDir) * (pi() / 180)), sin((SELECT degrees FROM compass WHERE point = f_WindDir9am) * (pi() / 180)), cos((SELECT degrees FROM compass WHERE point = f_WindDir9am) * (pi() / 180)), sin((SELECT degrees FROM compass WHERE point = f_WindDir3pm) * (pi() / 180)), cos((SELECT degrees FROM compass WHERE point = f_WindDir3pm) * (pi() / 180)), sin(Month * (2 * pi() / 12)), cos(Month * (2 * pi() / 12))] AS x FROM filled),
scaler AS (
  SELECT list(mean ORDER BY position) AS mu, list(scale ORDER BY position) AS sd
  FROM scaler_state WHERE model_version = 'rain-2022-01'
),
scaled AS (
  SELECT f.*, list_transform(f.x, lambda v, i: (v - s.mu[i]) / s.sd[i]) AS z0
  FROM feats f, scaler s
),
scaled2 AS (
  SELECT *, list_bool_or(list_transform(z0, lambda v: v IS NULL)) AS bad,
    list_transform(z0, lambda v: coalesce(v, 0.0)) AS z
  FROM scaled
),
nets AS (
  SELECT (SELECT list(ws ORDER BY out_unit) FROM (SELECT out_unit, list(weight ORDER BY in_unit) AS ws FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'regressor' AND layer = 1 AND in_unit IS NOT NULL GROUP BY out_unit)) AS rw1, (SELECT list(weight ORDER BY out_unit) FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'regressor' AND layer = 1 AND in_unit IS NULL) AS rb1, (SELECT list(ws ORDER BY out_unit) FROM (SELECT out_unit, list(weight ORDER BY in_unit) AS ws FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'regressor' AND layer = 2 AND in_unit IS NOT NULL GROUP BY out_unit)) AS rw2, (SELECT list(weight ORDER BY out_unit) FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'regressor' AND layer = 2 AND in_unit IS NULL) AS rb2, (SELECT list(ws ORDER BY out_unit) FROM (SELECT out_unit, list(weight ORDER BY in_unit) AS ws FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'regressor' AND layer = 3 AND in_unit IS NOT NULL GROUP BY out_unit)) AS rw3, (SELECT list(weight ORDER BY out_unit) FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'regressor' AND layer = 3 AND in_unit IS NULL) AS rb3,
         (SELECT list(ws ORDER BY out_unit) FROM (SELECT out_unit, list(weight ORDER BY in_unit) AS ws FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'classifier' AND layer = 1 AND in_unit IS NOT NULL GROUP BY out_unit)) AS cw1, (SELECT list(weight ORDER BY out_unit) FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'classifier' AND layer = 1 AND in_unit IS NULL) AS cb1, (SELECT list(ws ORDER BY out_unit) FROM (SELECT out_unit, list(weight ORDER BY in_unit) AS ws FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'classifier' AND layer = 2 AND in_unit IS NOT NULL GROUP BY out_unit)) AS cw2, (SELECT list(weight ORDER BY out_unit) FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'classifier' AND layer = 2 AND in_unit IS NULL) AS cb2, (SELECT list(ws ORDER BY out_unit) FROM (SELECT out_unit, list(weight ORDER BY in_unit) AS ws FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'classifier' AND layer = 3 AND in_unit IS NOT NULL GROUP BY out_unit)) AS cw3, (SELECT list(weight ORDER BY out_unit) FROM net_weights
        WHERE model_version = 'rain-2022-01' AND network = 'classifier' AND layer = 3 AND in_unit IS NULL) AS cb3
),
h1 AS (
  SELECT s.*, n.*,
    list_transform(range(1, 65), lambda o: greatest(list_dot_product(s.z, n.rw1[o]) + n.rb1[o], 0)) AS ra1,
    list_transform(range(1, 65), lambda o: greatest(list_dot_product(s.z, n.cw1[o]) + n.cb1[o], 0)) AS ca1
  FROM scaled2 s, nets n
),
h2 AS (
  SELECT *,
    list_transform(range(1, 33), lambda o: greatest(list_dot_product(ra1, rw2[o]) + rb2[o], 0)) AS ra2,
    list_transform(range(1, 33), lambda o: greatest(list_dot_product(ca1, cw2[o]) + cb2[o], 0)) AS ca2
  FROM h1
),
out AS (
  SELECT *,
    CASE WHEN bad THEN NULL ELSE greatest(list_dot_product(ra2, rw3[1]) + rb3[1], 0) END AS amount,
    CASE WHEN bad THEN NULL ELSE 1 / (1 + exp(-(list_dot_product(ca2, cw3[1]) + cb3[1]))) END AS prob
  FROM h2
)
SELECT request_id, received_at, Date, Location, CASE WHEN isnan(MinTemp_degC) THEN NULL ELSE MinTemp_degC END AS MinTemp_degC, CASE WHEN isnan(MaxTemp_degC) THEN NULL ELSE MaxTemp_degC END AS MaxTemp_degC, CASE WHEN isnan(RainfallToday_mm) THEN NULL ELSE RainfallToday_mm END AS RainfallToday_mm, CASE WHEN isnan(Evaporation_mm) THEN NULL ELSE Evaporation_mm END AS Evaporation_mm, CASE WHEN isnan(Sunshine_h) THEN NULL ELSE Sunshine_h END AS Sunshine_h, WindGustDir, CASE WHEN isnan(WindGustSpeed_kmh) THEN NULL ELSE WindGustSpeed_kmh END AS WindGustSpeed_kmh, WindDir9am, WindDir3pm, CASE WHEN isnan(WindSpeed9am_kmh) THEN NULL ELSE WindSpeed9am_kmh END AS WindSpeed9am_kmh, CASE WHEN isnan(WindSpeed3pm_kmh) THEN NULL ELSE WindSpeed3pm_kmh END AS WindSpeed3pm_kmh, CASE WHEN isnan(Humidity9am_pct) THEN NULL ELSE Humidity9am_pct END AS Humidity9am_pct, CASE WHEN isnan(Humidity3pm_pct) THEN NULL ELSE Humidity3pm_pct END AS Humidity3pm_pct, CASE WHEN isnan(Pressure9am_hPa) THEN NULL ELSE Pressure9am_hPa END AS Pressure9am_hPa, CASE WHEN isnan(Pressure3pm_hPa) THEN NULL ELSE Pressure3pm_hPa END AS Pressure3pm_hPa, CASE WHEN isnan(Cloud9am_oktas) THEN NULL ELSE Cloud9am_oktas END AS Cloud9am_oktas, CASE WHEN isnan(Cloud3pm_oktas) THEN NULL ELSE Cloud3pm_oktas END AS Cloud3pm_oktas, CASE WHEN isnan(Temp9am_degC) THEN NULL ELSE Temp9am_degC END AS Temp9am_degC, CASE WHEN isnan(Temp3pm_degC) THEN NULL ELSE Temp3pm_degC END AS Temp3pm_degC, RainToday,
  round_even(amount * 100, 0) / 100 + 0.0 AS pred_RainfallTomorrow_mm,
  round_even(prob * 10000, 0) / 10000 + 0.0 AS pred_RainTomorrow_prob,
  CASE WHEN prob IS NULL THEN NULL WHEN prob >= (SELECT threshold FROM model_runs WHERE model_version = 'rain-2022-01') THEN 'Yes' ELSE 'No' END AS pred_RainTomorrow
FROM out
