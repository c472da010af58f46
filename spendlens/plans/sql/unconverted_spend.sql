-- Campaigns that spent over 10 EUR and never converted.
SELECT campaign_id, CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur,
       CAST(SUM(conversions) AS BIGINT) AS total_conversions, MAX(date) AS last_date
FROM ad_facts GROUP BY campaign_id
HAVING COALESCE(SUM(conversions), 0) <= 0 AND SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2))) > 10
