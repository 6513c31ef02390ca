-- uses: hub_nominations, map_shippers
WITH yields AS (
    SELECT n.*, count(m.account_id) AS mapped, count(m.shipper_code) AS named
    FROM hub_nominations n
    LEFT JOIN map_shippers m
           ON m.account_id = n.account_id AND m.gas_day = n.gas_day AND m.contract_type = n.contract_type
          AND m.contract_id IS NOT DISTINCT FROM n.contract_id
          AND m.quantity_unit IS NOT DISTINCT FROM n.quantity_unit
    GROUP BY ALL
), problems AS (
    SELECT *, 'unmapped' AS problem FROM yields WHERE mapped > named
    UNION ALL
    SELECT *, 'out_of_range' FROM yields WHERE mapped = 0
    UNION ALL
    SELECT *, 'overlap' FROM yields WHERE named > 1
)
SELECT account_id, contract_id, problem,
       count(DISTINCT gas_day) AS days,
       min(gas_day) AS first_day,
       max(gas_day) AS last_day,
       sum(volume_kwh) AS volume_kwh
FROM problems
GROUP BY ALL
