-- The ten worst flagged campaigns within each catalogue channel.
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
)
SELECT c.channel,
       CAST(row_number() OVER (PARTITION BY c.channel
            ORDER BY m.cost_per_conversion_eur DESC, m.campaign_id ASC NULLS LAST) AS INTEGER) AS rank,
       m.campaign_id, m.total_cost_eur, m.total_conversions, m.cost_per_conversion_eur
FROM metrics m LEFT JOIN campaigns c ON c.campaign_id = m.campaign_id
WHERE m.cost_per_conversion_eur > 10.0
QUALIFY rank <= 10
