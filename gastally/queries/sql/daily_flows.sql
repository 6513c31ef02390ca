-- uses: home_dispatch
WITH points AS (
    SELECT account_id, gas_day, location_id,
           site_kind IS NOT NULL AS domestic,
           coalesce(sum(preliminary_allocation), 0) AS kwh
    FROM home_dispatch
    LEFT JOIN sites ON site_code = location_id AND site_kind IN ('domestic', 'hub_internal')
    WHERE site_kind = 'domestic' OR (site_kind IS NULL AND contract_type = 'Flow' AND location_id IS NOT NULL)
    GROUP BY ALL
)
SELECT account_id, gas_day,
       coalesce(sum(kwh) FILTER (domestic), 0) AS domestic_kwh,
       coalesce(sum(kwh) FILTER (NOT domestic AND kwh > 0), 0) AS entry_ic_kwh,
       coalesce(sum(kwh) FILTER (NOT domestic AND kwh < 0), 0) AS exit_ic_kwh
FROM points
GROUP BY ALL
