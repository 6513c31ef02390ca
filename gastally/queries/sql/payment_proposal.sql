-- uses: payment_disputes, duplicate_bills
-- given: invoice_ingest, invoice_audit, billed_quantities, pair_selfbills, settlement_overview
WITH credits AS (
    SELECT invoice_id, total_eur
    FROM settlement_overview JOIN pair_selfbills USING (invoice_id) JOIN invoice_files USING (invoice_id)
    WHERE side = 'Sales'
    QUALIFY row_number() OVER (PARTITION BY selfbill_id ORDER BY received_at, invoice_id) = 1
), bills AS (
    SELECT invoice_id, account_id,
           invoice_id IN (SELECT invoice_id FROM duplicate_bills) AS is_copy,
           rejected > 0 OR invoice_id IN (
               SELECT invoice_id FROM invoice_audit WHERE status NOT IN ('PASS', 'SKIPPED')
           ) AS needs_review,
           (SELECT coalesce(sum(amount), 0) FROM billed_quantities q
            WHERE q.invoice_id = b.invoice_id AND sequenced) AS billed_eur,
           (SELECT coalesce(sum(overcharge_eur), 0) FROM payment_disputes d
            WHERE d.invoice_id = b.invoice_id AND outcome = 'withheld') AS withheld_eur,
           coalesce(total_eur, 0) AS credit
    FROM invoice_ingest b LEFT JOIN credits USING (invoice_id)
    WHERE folder = 'bill' AND status = 'read'
)
SELECT invoice_id, account_id, billed_eur, withheld_eur,
       if(is_copy, 0, credit) AS credit_eur,
       if(is_copy, 0, billed_eur - withheld_eur - credit) AS payable_eur,
       CASE WHEN is_copy THEN 'DUPLICATE' WHEN withheld_eur > 0 THEN 'DISPUTE'
            WHEN needs_review THEN 'REVIEW' ELSE 'PAY' END AS decision
FROM bills
