-- uses: capacity_profiles, net_billed_locations
SELECT p.account_id, deal_number, deal_reference, instrument_type_name, buy_sell_name, service_type,
       deal_start_date, deal_end_date, p.location_id, location_name, start_date, end_date,
       calculated_profile_volume_kwh AS volume_kwh, price
FROM capacity_profiles p
JOIN locations l ON l.location_id = p.location_id
LEFT JOIN net_billed_locations n ON n.account_id = p.account_id AND n.location_id = p.location_id
WHERE p.location_id IN (SELECT location_id FROM location_countries WHERE country_code = 'BE')
  AND (price <> 0 OR (buy_sell_name = 'Sell' AND n.location_id IS NOT NULL AND deal_reference LIKE 'PRI_SEC_%'))
