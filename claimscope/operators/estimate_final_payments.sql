-- Known payments of every year and month, scaled by how earlier years grew since they were as old.
WITH once AS (
    SELECT *, date_trunc('month', timezone('UTC', submitted_at))::DATE AS month,
           coalesce(avg_total_payments * total_discharges, 0)::DOUBLE / 1e6 AS spend
    FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id, submitted_at) = 1
), bounds AS (
    SELECT min(month) AS low, max(month) AS high FROM once
), months AS (
    SELECT unnest(generate_series(low - INTERVAL 20 YEAR, high, INTERVAL 1 MONTH))::DATE AS m FROM bounds
), known AS (
    SELECT m, o.* FROM months JOIN once o ON o.month <= m
    QUALIFY ROW_NUMBER() OVER (PARTITION BY m, o.claim_id ORDER BY o.submitted_at DESC) = 1
), k AS (
    SELECT y.discharge_year AS y, m, coalesce((SELECT sum(spend) FROM known n WHERE n.m = months.m AND n.discharge_year = y.discharge_year), 0) AS v
    FROM months, (SELECT DISTINCT discharge_year FROM once WHERE discharge_year IS NOT NULL) y
), asked AS (
    SELECT DISTINCT discharge_year AS y, month AS m FROM once WHERE discharge_year IS NOT NULL
), parts AS (
    SELECT a.y, a.m,
           (SELECT sum(e.v) FROM k e WHERE e.y < a.y AND e.m = a.m) AS now,
           (SELECT sum(e.v) FROM k e WHERE e.y < a.y AND e.m = a.m - to_years((a.y - e.y)::INTEGER)) AS then_
    FROM asked a
)
SELECT p.y AS discharge_year, p.m AS as_of_month, own.v AS known_M, own.v * now / nullif(then_, 0) AS estimated_M, last.v AS final_M
FROM parts p
JOIN k own ON own.y = p.y AND own.m = p.m
JOIN k last ON last.y = p.y AND last.m = (SELECT high FROM bounds)
ORDER BY p.y, p.m
