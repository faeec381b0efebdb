SELECT Location, Date, CAST(Date AS DATE) AS parsed_date, CAST(month(CAST(Date AS DATE)) AS INTEGER) AS Month
FROM observations
