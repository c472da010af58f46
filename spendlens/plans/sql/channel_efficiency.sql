-- Spend, conversions, distinct campaigns and cost per conversion per normalised channel.
WITH rows AS (
    SELECT NULLIF(lower(trim(channel)), '') AS channel, campaign_id, conversions,
           CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                AS DECIMAL(18,2)) AS cost
    FROM ad_facts
), totals AS (
    SELECT channel, CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaigns,
           CAST(SUM(cost) AS DECIMAL(28,2)) AS total_cost_eur,
           CAST(SUM(conversions) AS BIGINT) AS total_conversions
    FROM rows GROUP BY channel
)
SELECT channel, campaigns, total_cost_eur, total_conversions,
       CASE WHEN total_conversions > 0
            THEN CAST(total_cost_eur AS DOUBLE) / CAST(total_conversions AS DOUBLE) END
           AS cost_per_conversion_eur
FROM totals
