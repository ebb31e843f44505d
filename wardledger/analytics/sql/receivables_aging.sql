-- uses: distinct_transactions
-- Each debt, net of the credits that name it, is unpaid as far as the debts up to it exceed all
-- the account's other credits.
WITH posted AS (
    SELECT *, DATE '2019-03-31' - posted_at::DATE AS age
    FROM distinct_transactions WHERE account_key > 0 AND age >= 0
), linked AS (
    SELECT c.transaction_key, d.transaction_key AS debt_key, c.amount
    FROM posted c JOIN posted d ON c.corrects_key = d.transaction_key
    WHERE c.account_key = d.account_key AND c.amount < 0 AND d.amount > 0
), netted AS (
    SELECT p.* REPLACE (p.amount + coalesce(
        (SELECT sum(amount) FROM linked WHERE debt_key = p.transaction_key), 0) AS amount)
    FROM posted p ANTI JOIN linked USING (transaction_key)
), aged AS (
    SELECT account_key, amount, age,
           greatest(0, least(greatest(amount, 0),
               sum(greatest(amount, 0)) OVER (account ORDER BY posted_at, transaction_key)
               + sum(least(amount, 0)) OVER account)) AS unpaid
    FROM netted WINDOW account AS (PARTITION BY account_key)
)
SELECT account_key, sum(amount) AS balance,
       sum(if(age <= 30, unpaid, 0)) AS due_0_to_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS due_31_to_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS due_61_to_90,
       sum(if(age > 90, unpaid, 0)) AS due_over_90
FROM aged GROUP BY 1 HAVING balance > 0
