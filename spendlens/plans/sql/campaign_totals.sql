-- Total spend (exact cents) and conversions per campaign; NULL ids form one group.
SELECT campaign_id,
       CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                     AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur,
       CAST(SUM(conversions) AS BIGINT) AS total_conversions
FROM ad_facts
GROUP BY campaign_id
