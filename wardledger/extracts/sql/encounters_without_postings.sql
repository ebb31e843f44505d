SELECT * FROM encounters ANTI JOIN billing_transactions USING (encounter_key)
