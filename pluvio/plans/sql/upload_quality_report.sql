WITH head AS (
  SELECT upload_id, starts_with(line, chr(65279)) AS bom,
    string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS names
  FROM request_uploads WHERE line_no = 1
),
named AS (
  SELECT *,
    CASE WHEN list_bool_and(list_transform(names, lambda n: list_contains(['Date', 'Location', 'MinTemp (°C)', 'MaxTemp (°C)', 'RainfallToday (mm)', 'Evaporation (mm)', 'Sunshine (h)', 'WindGustDir', 'WindGustSpeed (km/h)', 'WindDir9am', 'WindDir3pm', 'WindSpeed9am (km/h)', 'WindSpeed3pm (km/h)', 'Humidity9am (%)', 'Humidity3pm (%)', 'Pressure9am (hPa)', 'Pressure3pm (hPa)', 'Cloud9am (oktas)', 'Cloud3pm (oktas)', 'Temp9am (°C)', 'Temp3pm (°C)', 'RainToday'], n))) THEN 'scoring'
         WHEN list_bool_and(list_transform(names, lambda n: list_contains(['Date', 'Location', 'MinTemp', 'MaxTemp', 'Rainfall', 'Evaporation', 'Sunshine', 'WindGustDir', 'WindGustSpeed', 'WindDir9am', 'WindDir3pm', 'WindSpeed9am', 'WindSpeed3pm', 'Humidity9am', 'Humidity3pm', 'Pressure9am', 'Pressure3pm', 'Cloud9am', 'Cloud3pm', 'Temp9am', 'Temp3pm', 'RainToday'], n))) THEN 'training'
         ELSE 'mixed' END AS naming
  FROM head
),
data AS (
  SELECT d.upload_id, string_split(d.line, ',') AS fields, len(h.names) AS n_names
  FROM request_uploads d JOIN head h USING (upload_id) WHERE d.line_no > 1
),
per AS (
  SELECT upload_id, count(*) AS data_lines,
    count(*) FILTER (WHERE len(fields) <> n_names) AS bad_lines,
    coalesce(sum(CASE WHEN len(fields) = n_names THEN len(list_filter(fields, lambda x: x IN ('', 'NA', 'NaN', 'nan', '-nan', 'null', 'NULL', 'N/A', '#N/A', 'None', 'n/a'))) ELSE 0 END), 0) AS missing_cells
  FROM data GROUP BY upload_id
)
SELECT n.upload_id, n.bom, n.naming,
  CASE n.naming WHEN 'scoring' THEN n.names <> ['Date', 'Location', 'MinTemp (°C)', 'MaxTemp (°C)', 'RainfallToday (mm)', 'Evaporation (mm)', 'Sunshine (h)', 'WindGustDir', 'WindGustSpeed (km/h)', 'WindDir9am', 'WindDir3pm', 'WindSpeed9am (km/h)', 'WindSpeed3pm (km/h)', 'Humidity9am (%)', 'Humidity3pm (%)', 'Pressure9am (hPa)', 'Pressure3pm (hPa)', 'Cloud9am (oktas)', 'Cloud3pm (oktas)', 'Temp9am (°C)', 'Temp3pm (°C)', 'RainToday'] WHEN 'training' THEN n.names <> ['Date', 'Location', 'MinTemp', 'MaxTemp', 'Rainfall', 'Evaporation', 'Sunshine', 'WindGustDir', 'WindGustSpeed', 'WindDir9am', 'WindDir3pm', 'WindSpeed9am', 'WindSpeed3pm', 'Humidity9am', 'Humidity3pm', 'Pressure9am', 'Pressure3pm', 'Cloud9am', 'Cloud3pm', 'Temp9am', 'Temp3pm', 'RainToday'] END AS reordered,
  CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines,
  CAST(coalesce(p.bad_lines, 0) AS BIGINT) AS bad_lines,
  CAST(coalesce(p.missing_cells, 0) AS BIGINT) AS missing_cells
FROM named n LEFT JOIN per p USING (upload_id)
