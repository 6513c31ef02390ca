-- uses: home_dispatch, site_allocations, spot_prices
WITH months AS (
    SELECT account_id, last_day(gas_day) AS month_end, count(*) AS dispatch_rows, count(DISTINCT gas_day) AS days
    FROM home_dispatch
    GROUP BY ALL
), site_months AS (
    SELECT account_id, last_day(gas_day) AS month_end, count(*) AS sites, count(*) FILTER (NOT has_final) AS pending
    FROM site_allocations
    GROUP BY ALL
), price_months AS (
    SELECT last_day(gas_day) AS month_end,
           count(*) FILTER (given > 0) AS priced,
           count(*) FILTER (listed > 1) AS repeats
    FROM (SELECT gas_day, count(*) AS listed, count(spot_eur_kwh) AS given FROM spot_prices GROUP BY ALL)
    GROUP BY ALL
)
SELECT account_id,
       strftime(month_end, '%Y-%m') AS check_month,
       dispatch_rows,
       day(month_end) - days AS missing_days,
       coalesce(sites, 0) AS site_days,
       coalesce(pending, 0) AS pending_site_days,
       day(month_end) - coalesce(priced, 0) AS unpriced_days,
       coalesce(repeats, 0) AS repeated_price_days,
       missing_days + pending_site_days + unpriced_days + repeated_price_days = 0 AS ready
FROM months
LEFT JOIN site_months USING (account_id, month_end)
LEFT JOIN price_months USING (month_end)
