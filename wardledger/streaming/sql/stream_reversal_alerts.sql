-- uses: ledger_charges
SELECT department_key, posted_at::DATE - days_back AS period_start, count(*) AS charge_count,
       count(*) FILTER (amount < 0) AS reversal_count,
       sum(amount) FILTER (amount < 0) AS reversed_amount
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM ledger_charges)
WHERE posted_at IS NOT NULL AND department_key IS NOT NULL AND amount <> 0
GROUP BY 1, 2
HAVING reversal_count >= 3 AND reversal_count * 20 > charge_count
