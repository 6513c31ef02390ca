-- uses: capacity_profiles
SELECT DISTINCT account_id, location_id
FROM capacity_profiles
WHERE buy_sell_name = 'Sell' AND price > 0 AND deal_reference NOT ILIKE '%conversion%' AND location_id IS NOT NULL
