-- The exported state table computed on the latest version of every claim only.
WITH g AS (
    SELECT p.state,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.readmitted_30day) AS BIGINT) AS total_readmissions,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(c.avg_covered_charges) AS HUGEINT) AS bd,
           CAST(SUM(c.avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(c.avg_medicare_payment) AS HUGEINT) AS md,
           CAST(SUM(c.avg_total_payments) * 100 AS HUGEINT) AS pn,
           CAST(COUNT(c.avg_total_payments) AS HUGEINT) AS pd
    FROM (SELECT * FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1) c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state
)
SELECT state, total_claims, total_patients, total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmission_rate_pct,
       CAST(CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS DOUBLE) / 100 AS avg_billed,
       CAST(CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS DOUBLE) / 100 AS avg_medicare_paid,
       CAST(CASE WHEN pd = 0 THEN NULL WHEN pn >= 0 THEN (2 * pn + pd) // (2 * pd) ELSE (2 * pn - pd) // (2 * pd) END AS DOUBLE) / 100 AS avg_total_payment
FROM g
ORDER BY readmission_rate_pct DESC NULLS LAST, state ASC NULLS FIRST
