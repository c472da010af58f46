-- Campaigns with fact rows but no catalogue entry: rows and exact spend.
SELECT f.campaign_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CAST(CASE WHEN isnan(f.cost_eur) OR isinf(f.cost_eur) THEN NULL ELSE f.cost_eur END
                     AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur
FROM ad_facts f
WHERE f.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = f.campaign_id)
GROUP BY f.campaign_id
