-- uses: eligible_profiles
WITH dated AS (
    SELECT *,
           date_trunc('month', end_date)::DATE AS from_month,
           row_number() OVER (
               PARTITION BY deal_number, start_date
               ORDER BY price DESC NULLS LAST, volume_kwh DESC NULLS LAST, end_date DESC, location_id
           ) AS place
    FROM eligible_profiles
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
), spans AS (
    SELECT *, (
        SELECT min(better.from_month)
        FROM dated better
        WHERE better.deal_number = p.deal_number AND better.start_date = p.start_date AND better.place < p.place
    ) AS until_month
    FROM dated p
)
SELECT * EXCLUDE (place)
FROM spans
WHERE until_month IS NULL OR from_month < until_month
