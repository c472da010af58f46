-- Sets of identical fact rows with at least two members, and their size.
SELECT campaign_id, campaign_name, channel, impressions, clicks, conversions, cost_eur, date,
       loaded_at, batch_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM ad_facts
GROUP BY ALL
HAVING COUNT(*) >= 2
