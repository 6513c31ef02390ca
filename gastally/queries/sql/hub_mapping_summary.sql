SELECT account_id,
       count(*) AS mapping_rows,
       count(DISTINCT shipper_code) AS shippers,
       count(DISTINCT contract_group_id) AS contracts,
       count(*) - count(valid_to) AS open_ended
FROM shipper_mapping
WHERE node_id_delivery = 'ZTPH'
GROUP BY ALL
