-- The portfolio summary over all rows loaded up to each batch.
WITH batches AS (SELECT DISTINCT batch_id FROM ad_facts),
per_batch AS (
    SELECT campaign_id, batch_id,
           SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                    AS DECIMAL(18,2))) AS cost,
           SUM(conversions) AS conversions
    FROM ad_facts GROUP BY campaign_id, batch_id
), upto AS (
    SELECT b.batch_id, p.campaign_id, SUM(p.cost) AS cost, SUM(p.conversions) AS conversions
    FROM batches b JOIN per_batch p ON p.batch_id <= b.batch_id
    GROUP BY b.batch_id, p.campaign_id
), counts AS (
    SELECT batch_id, CAST(COUNT(*) AS BIGINT) AS total,
           CAST(COUNT(*) FILTER (WHERE conversions > 0
                AND CAST(cost AS DOUBLE) / CAST(conversions AS DOUBLE) > 10.0) AS BIGINT) AS inefficient
    FROM upto GROUP BY batch_id
)
SELECT batch_id, total, inefficient,
       CAST(inefficient AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 AS inefficient_pct,
       CAST(inefficient AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 >= 2.5 AS alert
FROM counts
