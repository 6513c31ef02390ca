-- uses: map_shippers, latest_feed
WITH dispatched AS (
    SELECT account_id, gas_day, shipper_code, sum(volume_kwh) AS kwh
    FROM map_shippers
    WHERE shipper_code IS NOT NULL
    GROUP BY ALL
), traded AS (
    SELECT account_id, gas_day, shippercode AS shipper_code, sum(quantity) AS kwh
    FROM latest_feed
    WHERE shippercode IS NOT NULL AND quantity_unit IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, gas_day, shipper_code,
       coalesce(dispatched.kwh, 0) AS dispatch_kwh,
       coalesce(traded.kwh, 0) AS feed_kwh,
       dispatch_kwh + feed_kwh AS net_kwh,
       CASE sign(net_kwh) WHEN 1 THEN 'NET BUY' WHEN -1 THEN 'NET SELL' ELSE 'FLAT' END AS net_position
FROM dispatched
FULL JOIN traded USING (account_id, gas_day, shipper_code)
