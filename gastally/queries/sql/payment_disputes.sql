-- uses: audit_readiness, duplicate_bills
-- given: bill_gaps, invoice_audit
SELECT invoice_id, account_id, check_name, check_month, status, overcharge_eur,
       CASE WHEN invoice_id IN (SELECT invoice_id FROM duplicate_bills) THEN 'copy'
            WHEN status NOT IN ('FLAGGED', 'REVIEW REQUIRED') THEN 'not flagged'
            WHEN check_name IN ('settlement', 'energy') AND ready IS NOT TRUE THEN 'records incomplete'
            ELSE 'withheld' END AS outcome
FROM bill_gaps
JOIN invoice_audit USING (invoice_id, account_id, check_name, check_month)
LEFT JOIN audit_readiness USING (account_id, check_month)
WHERE overcharge_eur > 1
