-- uses: hub_nominations
SELECT n.*, m.shipper_code
FROM hub_nominations n
LEFT JOIN shipper_mapping m
       ON m.account_id = n.account_id AND m.contract_group_id = n.contract_id AND m.node_id_delivery = 'ZTPH'
WHERE coalesce(m.valid_from <= n.gas_day::TIMESTAMP, true) AND coalesce(m.valid_to >= n.gas_day::TIMESTAMP, true)
