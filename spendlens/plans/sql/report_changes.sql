-- Campaigns above 10 EUR per conversion after batch 20250531 or 20250630, and how that changed.
WITH rows AS (SELECT campaign_id, batch_id, conversions, CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2)) AS cost FROM ad_facts),
old AS (
    SELECT campaign_id, SUM(cost) AS cost, SUM(conversions) AS n FROM rows WHERE batch_id <= 20250531 GROUP BY 1
), new AS (
    SELECT campaign_id, SUM(cost) AS cost, SUM(conversions) AS n FROM rows WHERE batch_id <= 20250630 GROUP BY 1
), both_states AS (
    SELECT new.campaign_id, COALESCE(new.cost, 0) - COALESCE(old.cost, 0) AS added,
           CASE WHEN old.n > 0 THEN CAST(old.cost AS DOUBLE) / old.n END AS before,
           CASE WHEN new.n > 0 THEN CAST(new.cost AS DOUBLE) / new.n END AS after
    FROM new LEFT JOIN old ON new.campaign_id IS NOT DISTINCT FROM old.campaign_id
)
SELECT b.campaign_id, c.account_code,
       CASE WHEN before > 10 AND after > 10 THEN 'ongoing' WHEN after > 10 THEN 'new' ELSE 'resolved' END,
       before, after, CAST(added AS DECIMAL(28,2))
FROM both_states b LEFT JOIN campaigns c ON b.campaign_id = c.campaign_id
WHERE before > 10 OR after > 10
