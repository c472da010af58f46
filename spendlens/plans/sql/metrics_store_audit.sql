-- Stored totals that the facts up to the last merged batch don't explain.
WITH both_totals AS (
    SELECT campaign_id, last_batch_id, total_cost_eur AS stored_cost_eur, total_conversions AS stored_conversions,
           (SELECT COALESCE(CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2))) AS DECIMAL(28,2)), 0) FROM ad_facts f
            WHERE f.campaign_id = s.campaign_id AND f.batch_id <= s.last_batch_id) AS fact_cost_eur,
           (SELECT COALESCE(CAST(SUM(conversions) AS BIGINT), 0) FROM ad_facts f
            WHERE f.campaign_id = s.campaign_id AND f.batch_id <= s.last_batch_id) AS fact_conversions
    FROM metrics_store s
)
SELECT campaign_id, last_batch_id, stored_cost_eur, fact_cost_eur, stored_cost_eur - fact_cost_eur,
       stored_conversions, fact_conversions, stored_conversions - fact_conversions
FROM both_totals WHERE stored_cost_eur <> fact_cost_eur OR stored_conversions <> fact_conversions
