-- The lowest candidate threshold (0.0 or a campaign's ratio) whose flagged share is below 2.5%.
WITH totals AS (
    SELECT campaign_id,
           CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                         AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur,
           CAST(SUM(conversions) AS BIGINT) AS total_conversions
    FROM ad_facts
    GROUP BY campaign_id
), metrics AS (
    SELECT campaign_id, total_cost_eur, total_conversions,
           CASE WHEN total_conversions > 0
                THEN CAST(total_cost_eur AS DOUBLE) / CAST(total_conversions AS DOUBLE) END
               AS cost_per_conversion_eur
    FROM totals
), candidates AS (
    SELECT CAST(0.0 AS DOUBLE) AS t
    UNION
    SELECT DISTINCT cost_per_conversion_eur FROM metrics WHERE cost_per_conversion_eur IS NOT NULL
), scored AS (
    SELECT t, (SELECT COUNT(*) FROM metrics WHERE cost_per_conversion_eur > t) AS above,
           (SELECT COUNT(*) FROM metrics) AS total
    FROM candidates
), best AS (
    SELECT t, above FROM scored
    WHERE total > 0 AND CAST(above AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 < 2.5
    ORDER BY t LIMIT 1
)
SELECT b.t AS threshold, CAST(COALESCE(b.above, 0) AS BIGINT) AS inefficient,
       CAST((SELECT COUNT(*) FROM metrics) AS BIGINT) AS total
FROM (SELECT 1) one LEFT JOIN best b ON TRUE
