-- Per month and normalised channel: spend, spend of campaigns flagged on their whole history, shares.
WITH rows AS (
    SELECT campaign_id, date_trunc('month', date) AS month, NULLIF(lower(trim(channel)), '') AS channel,
           CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2)) AS cost,
           conversions
    FROM ad_facts
), campaigns AS (
    SELECT campaign_id,
           SUM(conversions) > 0 AND CAST(SUM(cost) AS DOUBLE) / CAST(SUM(conversions) AS DOUBLE) > 10.0
               AS flagged
    FROM rows GROUP BY campaign_id
), rolled AS (
    SELECT r.month, r.channel, SUM(r.cost) AS spend,
           COALESCE(SUM(r.cost) FILTER (WHERE c.flagged), 0) AS flagged_spend
    FROM rows r LEFT JOIN campaigns c ON c.campaign_id IS NOT DISTINCT FROM r.campaign_id
    GROUP BY r.month, r.channel
)
SELECT CAST(month AS DATE) AS month, channel,
       CAST(spend AS DECIMAL(28,2)) AS total_cost_eur,
       CAST(flagged_spend AS DECIMAL(28,2)) AS flagged_cost_eur,
       CASE WHEN SUM(spend) OVER (PARTITION BY month) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER (PARTITION BY month) AS DOUBLE) * 100.0 END
           AS spend_share_pct,
       CASE WHEN spend <> 0 THEN CAST(flagged_spend AS DOUBLE) / CAST(spend AS DOUBLE) * 100.0 END
           AS flagged_share_pct
FROM rolled
