-- The portfolio summary at thresholds 5, 7.5, 10, 15 and 20 EUR per conversion.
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
), thresholds AS (
    SELECT CAST(t AS DOUBLE) AS threshold FROM (VALUES (5.0), (7.5), (10.0), (15.0), (20.0)) v(t)
), counts AS (
    SELECT threshold, CAST(COUNT(*) AS BIGINT) AS total,
           CAST(COUNT(*) FILTER (WHERE cost_per_conversion_eur > threshold) AS BIGINT) AS inefficient
    FROM thresholds CROSS JOIN metrics GROUP BY threshold
)
SELECT threshold, total, inefficient,
       CAST(inefficient AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 AS inefficient_pct,
       CAST(inefficient AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 >= 2.5 AS alert
FROM counts
