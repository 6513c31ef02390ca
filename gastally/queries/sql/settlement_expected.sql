-- uses: site_allocations
SELECT account_id, gas_day,
       sum(greatest(-delta_kwh, 0)) AS expected_purchase_kwh,
       sum(greatest(delta_kwh, 0)) AS expected_sale_kwh,
       bool_or(has_final) AS has_final
FROM site_allocations
GROUP BY ALL
