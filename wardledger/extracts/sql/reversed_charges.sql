-- uses: ledger_charges
SELECT * FROM ledger_charges WHERE amount < 0 AND quantity <> 0 AND encounter_key > 0
