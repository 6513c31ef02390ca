SELECT *
FROM dispatch
WHERE gas_day IS NOT NULL AND country = 'BE' AND balancing_country = 'BE'
