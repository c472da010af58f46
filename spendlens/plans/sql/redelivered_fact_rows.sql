-- Row contents delivered in more than one load batch.
SELECT campaign_id, campaign_name, channel, impressions, clicks, conversions, cost_eur, date,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches,
       MIN(batch_id) AS first_batch_id,
       MAX(batch_id) AS last_batch_id
FROM ad_facts
GROUP BY campaign_id, campaign_name, channel, impressions, clicks, conversions, cost_eur, date
HAVING COUNT(DISTINCT batch_id) >= 2
