-- uses: eligible_profiles
-- given: invoice_periods, seasonal_window
SELECT *
FROM eligible_profiles p
WHERE EXISTS (
    SELECT 1
    FROM invoice_periods bill JOIN seasonal_window USING (invoice_id)
    WHERE bill.account_id = p.account_id AND p.start_date >= scan_start AND p.end_date <= month_end
)
