-- uses: home_dispatch
SELECT account_id, gas_day, contract_id, contract_type, quantity_unit, location_id,
       sum(nomination) AS nomination,
       sum(preliminary_allocation) AS preliminary_allocation,
       sum(final_allocation) AS final_allocation
FROM home_dispatch
GROUP BY ALL
