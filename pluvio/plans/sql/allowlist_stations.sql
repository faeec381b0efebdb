SELECT *
FROM observations
WHERE Location IN ('Brindamere', 'Corvanna', 'CorvannaAirport', 'Wyndalup', 'Ostrelly', 'OstrellyAirport')
