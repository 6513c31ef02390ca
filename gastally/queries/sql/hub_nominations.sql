-- uses: home_dispatch
SELECT account_id, gas_day, contract_id, contract_type, quantity_unit, sum(nomination) AS volume_kwh
FROM home_dispatch
WHERE location_id = 'ZTPH' AND nomination IS NOT NULL
  AND contract_type NOT ILIKE '%optimize%' AND contract_type NOT ILIKE '%balance%'
GROUP BY ALL
