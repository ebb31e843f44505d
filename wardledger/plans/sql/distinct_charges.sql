-- uses: ledger_charges
SELECT DISTINCT * FROM ledger_charges
