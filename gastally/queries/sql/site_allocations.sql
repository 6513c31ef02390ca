-- uses: home_dispatch
WITH totals AS (
    SELECT account_id, gas_day, location_id,
           sum(preliminary_allocation) AS prelim_kwh,
           sum(final_allocation) AS final_kwh,
           coalesce(sum(final_allocation), 0) - coalesce(sum(preliminary_allocation), 0) AS change
    FROM home_dispatch
    WHERE location_id IN (SELECT site_code FROM sites WHERE site_kind = 'domestic')
    GROUP BY ALL
)
SELECT account_id, gas_day, location_id, prelim_kwh, final_kwh,
       coalesce(final_kwh, 0) <> 0 AS has_final,
       CASE WHEN abs(change) < 10 THEN 0 ELSE change END AS delta_kwh
FROM totals
