SELECT account_id,
       coalesce(nullif(regexp_extract(file_name, '[0-9]{10}'), ''), file_name) AS document_number,
       invoice_id,
       file_name,
       count(*) OVER (PARTITION BY account_id, document_number) AS copies
FROM invoice_files
WHERE folder = 'selfbill' AND file_name ILIKE '%.xml'
QUALIFY row_number() OVER (PARTITION BY account_id, document_number ORDER BY file_name, invoice_id) = 1
