-- Per advertiser account: campaigns, flagged campaigns, spend, flagged spend and ratios.
WITH totals AS (
    SELECT campaign_id,
           CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                         AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur,
           CAST(SUM(conversions) AS BIGINT) AS total_conversions
    FROM ad_facts
    GROUP BY campaign_id
), metrics AS (
    SELECT *, COALESCE(total_conversions > 0
                       AND CAST(total_cost_eur AS DOUBLE) / CAST(total_conversions AS DOUBLE) > 10.0,
                       FALSE) AS flagged
    FROM totals
), accounts AS (
    SELECT c.account_code, CAST(COUNT(*) AS BIGINT) AS campaigns,
           CAST(COUNT(*) FILTER (WHERE m.flagged) AS BIGINT) AS flagged_campaigns,
           CAST(SUM(m.total_cost_eur) AS DECIMAL(28,2)) AS total_cost_eur,
           CAST(SUM(m.total_conversions) AS BIGINT) AS total_conversions,
           CAST(COALESCE(SUM(m.total_cost_eur) FILTER (WHERE m.flagged), 0) AS DECIMAL(28,2)) AS flagged_cost_eur
    FROM metrics m LEFT JOIN campaigns c ON c.campaign_id = m.campaign_id
    GROUP BY c.account_code
)
SELECT account_code, campaigns, flagged_campaigns, total_cost_eur, total_conversions, flagged_cost_eur,
       CASE WHEN total_conversions > 0
            THEN CAST(total_cost_eur AS DOUBLE) / CAST(total_conversions AS DOUBLE) END
           AS cost_per_conversion_eur,
       CASE WHEN total_cost_eur <> 0
            THEN CAST(flagged_cost_eur AS DOUBLE) / CAST(total_cost_eur AS DOUBLE) * 100.0 END
           AS flagged_spend_pct
FROM accounts
