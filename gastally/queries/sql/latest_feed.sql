SELECT account_id, counterparty, shippercode, delivery_time, delivery_time::DATE AS gas_day,
       enqueued_time, quantity_unit, quantity
FROM trade_feed
WHERE location_name = 'ZTPH Hub (H-Zone)' AND delivery_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, counterparty, shippercode, delivery_time
    ORDER BY enqueued_time DESC NULLS LAST, quantity DESC NULLS LAST, quantity_unit DESC NULLS LAST
) = 1
