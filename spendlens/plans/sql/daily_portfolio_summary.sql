-- Per activity day: campaign groups, flagged groups, share and alert.
WITH totals AS (
    SELECT campaign_id, date,
           CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                         AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur,
           CAST(SUM(conversions) AS BIGINT) AS total_conversions
    FROM ad_facts
    GROUP BY campaign_id, date
), daily AS (
    SELECT date,
           CASE WHEN total_conversions > 0
                THEN CAST(total_cost_eur AS DOUBLE) / CAST(total_conversions AS DOUBLE) END AS r
    FROM totals
), counts AS (
    SELECT date, CAST(COUNT(*) AS BIGINT) AS total,
           CAST(COUNT(*) FILTER (WHERE r > 10.0) AS BIGINT) AS inefficient
    FROM daily GROUP BY date
)
SELECT date, total, inefficient,
       CAST(inefficient AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 AS inefficient_pct,
       CAST(inefficient AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 >= 2.5 AS alert
FROM counts
