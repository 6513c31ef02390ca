SELECT publication_date + 1 AS gas_day,
       (publisher_column_value::DECIMAL(28, 9) * 0.001)::DECIMAL(21, 12) AS spot_eur_kwh
FROM prices
WHERE publication_date IS NOT NULL
  AND series_keys = 'ZTP,Day' AND publisher_column_name = 'Index' AND data_package = 'GasSpotIndex'
