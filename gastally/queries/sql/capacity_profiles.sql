SELECT *
FROM deals
JOIN deal_profiles USING (deal_number)
WHERE instrument_type_name IN ('COMM-CAP-ENTRY', 'COMM-CAP-EXIT')
  AND service_type IN ('Firm', 'Interruptible')
  AND tran_status = 'Validated'
  AND settlement_type_id = 1
