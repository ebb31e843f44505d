-- uses: charge_summary
SELECT * FROM charge_summary
