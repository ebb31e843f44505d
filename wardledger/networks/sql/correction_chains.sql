-- uses: distinct_transactions
WITH RECURSIVE links AS (
    SELECT child.transaction_key AS child_key, parent.transaction_key AS parent_key
    FROM distinct_transactions child
    JOIN distinct_transactions parent ON parent.transaction_key = child.corrects_key
    WHERE parent.transaction_key < child.transaction_key
), walked (transaction_key, root_key, depth) AS (
    SELECT DISTINCT parent_key, parent_key, 0 FROM links
    WHERE parent_key NOT IN (SELECT child_key FROM links)
    UNION ALL
    SELECT child_key, root_key, depth + 1 FROM walked JOIN links ON parent_key = transaction_key
)
SELECT walked.*, count(*) OVER chain AS chain_size,
       sum(coalesce(amount, 0)) OVER chain AS chain_amount
FROM walked JOIN distinct_transactions USING (transaction_key)
WINDOW chain AS (PARTITION BY root_key)
