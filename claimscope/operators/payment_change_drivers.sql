-- Change in payments against the year before, split into volume, mix and price per diagnosis category.
WITH cur AS (
    SELECT * FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1
), used AS (
    SELECT * FROM cur WHERE discharge_year IS NOT NULL AND avg_total_payments IS NOT NULL AND total_discharges > 0
), years AS (
    SELECT discharge_year AS y, LAG(discharge_year) OVER (ORDER BY discharge_year) AS y0,
           sum(total_discharges)::DOUBLE AS D1, LAG(sum(total_discharges)) OVER (ORDER BY discharge_year)::DOUBLE AS D0
    FROM used GROUP BY discharge_year
), parts AS (
    SELECT y, D1, D0, diagnosis_category,
           coalesce(sum(total_discharges) FILTER (discharge_year = y), 0)::DOUBLE AS d,
           coalesce(sum(total_discharges) FILTER (discharge_year = y0), 0)::DOUBLE AS d_before,
           coalesce(sum(avg_total_payments * total_discharges) FILTER (discharge_year = y), 0)::DOUBLE AS pay,
           coalesce(sum(avg_total_payments * total_discharges) FILTER (discharge_year = y0), 0)::DOUBLE AS pay_before
    FROM years JOIN used ON discharge_year IN (y, y0)
    WHERE y0 IS NOT NULL GROUP BY ALL
), priced AS (
    SELECT *, coalesce(pay / nullif(d, 0), pay_before / d_before) AS p, coalesce(pay_before / nullif(d_before, 0), pay / d) AS p_before FROM parts
)
SELECT y AS discharge_year, diagnosis_category,
       (d * p - d_before * p_before) / 1e6 AS change_M,
       (D1 - D0) * d_before / D0 * p_before / 1e6 AS volume_M,
       (d - d_before * D1 / D0) * p_before / 1e6 AS mix_M,
       d * (p - p_before) / 1e6 AS price_M
FROM priced ORDER BY discharge_year, diagnosis_category NULLS FIRST
