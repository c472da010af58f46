-- Each campaign's part in the change of the overall cost per conversion from May to June 2025.
WITH months AS (
    SELECT campaign_id, conversions, date >= DATE '2025-06-01' AS later,
           CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2)) AS cost
    FROM ad_facts
    WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
), totals AS (
    SELECT campaign_id,
           COALESCE(SUM(cost) FILTER (NOT later), 0) AS previous_cost,
           COALESCE(SUM(conversions) FILTER (NOT later), 0) AS previous_conversions,
           COALESCE(SUM(cost) FILTER (later), 0) AS cost,
           COALESCE(SUM(conversions) FILTER (later), 0) AS conversions
    FROM months
    GROUP BY campaign_id
), overall AS (
    SELECT SUM(previous_conversions)::DOUBLE AS n0, SUM(conversions)::DOUBLE AS n1,
           (SUM(previous_cost)::DOUBLE / SUM(previous_conversions) + SUM(cost)::DOUBLE / SUM(conversions)) / 2 AS mean
    FROM totals
)
SELECT campaign_id, CAST(previous_cost AS DECIMAL(28,2)) AS previous_cost_eur, CAST(previous_conversions AS BIGINT) AS previous_conversions,
       CAST(cost AS DECIMAL(28,2)) AS cost_eur, CAST(conversions AS BIGINT) AS conversions,
       (cost::DOUBLE - mean * conversions) / n1 - (previous_cost::DOUBLE - mean * previous_conversions) / n0 AS contribution_eur
FROM totals, overall
WHERE n0 > 0 AND n1 > 0
