-- The frequency and log count of each payment's two accounts.
WITH counted AS (
    SELECT txn_id,
           nullif(count(nameorig) OVER (PARTITION BY nameorig), 0) AS same_payer,
           count(nameorig) OVER () AS with_payer,
           nullif(count(namedest) OVER (PARTITION BY namedest), 0) AS same_payee,
           count(namedest) OVER () AS with_payee
    FROM (SELECT DISTINCT ON (txn_id) * FROM payments)
)
SELECT txn_id,
       same_payer / with_payer AS orig_frequency,
       ln(1 + same_payer) AS orig_log_count,
       same_payee / with_payee AS dest_frequency,
       ln(1 + same_payee) AS dest_log_count
FROM counted
