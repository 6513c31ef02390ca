SELECT invoice_id, account_id, file_name,
       first_value(invoice_id) OVER copies AS original_id,
       first_value(file_name) OVER copies AS original_file
FROM invoice_files
WHERE folder = 'bill' AND file_name ILIKE '%.xml' AND xml_text <> ''
WINDOW copies AS (PARTITION BY account_id, xml_text ORDER BY received_at, invoice_id)
QUALIFY invoice_id <> original_id
