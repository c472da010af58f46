-- Per campaign: summed funnel counts, click-through rate and conversion rate.
WITH sums AS (
    SELECT campaign_id,
           CAST(SUM(impressions) AS BIGINT) AS impressions,
           CAST(SUM(clicks) AS BIGINT) AS clicks,
           CAST(SUM(conversions) AS BIGINT) AS conversions
    FROM ad_facts GROUP BY campaign_id
)
SELECT campaign_id, impressions, clicks, conversions,
       CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) END AS ctr,
       CASE WHEN clicks > 0 THEN CAST(conversions AS DOUBLE) / CAST(clicks AS DOUBLE) END AS cvr
FROM sums
