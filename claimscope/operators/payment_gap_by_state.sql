-- Billed-minus-Medicare dollars per state, weighted by discharges, over claims carrying both amounts.
WITH g AS (
    SELECT p.state,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.avg_covered_charges * c.total_discharges) * 100 AS HUGEINT) AS billed,
           CAST(SUM(c.avg_medicare_payment * c.total_discharges) * 100 AS HUGEINT) AS medicare
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    WHERE c.avg_covered_charges IS NOT NULL AND c.avg_medicare_payment IS NOT NULL
    GROUP BY p.state
), q AS (
    SELECT state, total_patients, billed, medicare, billed - medicare AS gap,
           CAST(total_patients AS HUGEINT) AS tp,
           CASE WHEN billed < 0 THEN -medicare ELSE medicare END * 10000 AS mn, abs(billed) AS bd
    FROM g
)
SELECT state, total_patients,
       CAST(CASE WHEN billed >= 0 THEN (2 * billed + 1000000) // 2000000 ELSE (2 * billed - 1000000) // 2000000 END AS DOUBLE) / 100 AS total_billed_M,
       CAST(CASE WHEN medicare >= 0 THEN (2 * medicare + 1000000) // 2000000 ELSE (2 * medicare - 1000000) // 2000000 END AS DOUBLE) / 100 AS total_medicare_M,
       CAST(CASE WHEN gap >= 0 THEN (2 * gap + 1000000) // 2000000 ELSE (2 * gap - 1000000) // 2000000 END AS DOUBLE) / 100 AS payment_gap_M,
       CAST(CASE WHEN tp = 0 THEN NULL WHEN gap >= 0 THEN (2 * gap + tp) // (2 * tp) ELSE (2 * gap - tp) // (2 * tp) END AS DOUBLE) / 100 AS gap_per_discharge,
       CAST(CASE WHEN bd = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + bd) // (2 * bd) ELSE (2 * mn - bd) // (2 * bd) END AS DOUBLE) / 100 AS medicare_share_pct
FROM q
ORDER BY payment_gap_M DESC NULLS LAST, state ASC NULLS FIRST
