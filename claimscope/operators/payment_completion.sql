-- Each year recounted for every month end from the versions submitted by then.
WITH once AS (
    SELECT *, date_trunc('month', timezone('UTC', submitted_at))::DATE AS month,
           coalesce(avg_total_payments * total_discharges, 0)::DECIMAL(38, 2) AS spend
    FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id, submitted_at) = 1
), asked AS (
    SELECT DISTINCT discharge_year, month FROM once
), known AS (
    SELECT a.month, o.* EXCLUDE (month) FROM (SELECT DISTINCT month FROM asked) a JOIN once o ON o.month <= a.month
    QUALIFY ROW_NUMBER() OVER (PARTITION BY a.month, o.claim_id ORDER BY o.submitted_at DESC) = 1
), sums AS (
    SELECT a.discharge_year, a.month, count(k.claim_id) AS claims, (coalesce(sum(k.spend), 0) * 100)::HUGEINT AS cents
    FROM asked a LEFT JOIN known k ON k.month = a.month AND k.discharge_year IS NOT DISTINCT FROM a.discharge_year
    GROUP BY ALL
), today AS (
    SELECT discharge_year, (sum(spend) * 100)::HUGEINT AS cents FROM (
        SELECT * FROM once QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1) GROUP BY ALL
)
SELECT s.discharge_year, s.month AS as_of_month, s.claims AS known_claims,
       (CASE WHEN s.cents >= 0 THEN (2 * s.cents + 1000000) // 2000000 ELSE -((1000000 - 2 * s.cents) // 2000000) END)::DOUBLE / 100 AS payments_M,
       CASE WHEN coalesce(t.cents, 0) != 0 THEN
           (CASE WHEN (s.cents >= 0) = (t.cents > 0) THEN 1 ELSE -1 END
            * ((2 * abs(s.cents) * 10000 + abs(t.cents)) // (2 * abs(t.cents))))::DOUBLE / 100 END AS completion_pct
FROM sums s LEFT JOIN today t ON s.discharge_year IS NOT DISTINCT FROM t.discharge_year
ORDER BY s.discharge_year NULLS FIRST, s.month
