-- Each delivery billed once, in the earliest month that is neither before its own nor closed when it arrived.
WITH usable AS (
    SELECT campaign_id, translate(replace(replace(campaign_name, ',', ''), '.', ''), ' -', '__') AS campaign_name,
           lower(NULLIF(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '')) AS low,
           NULLIF(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS channel,
           impressions, clicks, conversions, CAST(cost_eur AS DECIMAL(18,2)) AS cost_eur, date, loaded_at
    FROM ad_facts
    WHERE campaign_id IS NOT NULL AND NOT isnan(cost_eur) AND conversions >= 0
      AND COALESCE(clicks <= impressions, TRUE) AND COALESCE(conversions <= clicks, TRUE)
), deliveries AS (
    SELECT campaign_id, cost_eur, date, min(loaded_at) AS loaded_at
    FROM usable
    GROUP BY campaign_id, campaign_name, CASE WHEN low IN ('search', 'display', 'social', 'video') THEN low ELSE channel END,
             impressions, clicks, conversions, cost_eur, date
), billed AS (
    SELECT campaign_id, cost_eur, date_trunc('month', COALESCE(date, CAST(loaded_at AS DATE))) AS active,
           greatest(active, date_trunc('month', loaded_at - INTERVAL 5 DAY)) AS month
    FROM deliveries
)
SELECT account_code, CAST(month AS DATE) AS month,
       CAST(COALESCE(sum(cost_eur) FILTER (active = month), 0) AS DECIMAL(28,2)) AS current_eur,
       CAST(COALESCE(sum(cost_eur) FILTER (active < month), 0) AS DECIMAL(28,2)) AS adjustment_eur,
       CAST(sum(cost_eur) AS DECIMAL(28,2)) AS total_eur
FROM billed LEFT JOIN campaigns USING (campaign_id)
GROUP BY ALL
