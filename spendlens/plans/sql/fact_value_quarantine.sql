-- Fact rows that cannot be attributed or measured, with the first failing reason.
SELECT * FROM (
    SELECT *,
           CASE WHEN campaign_id IS NULL THEN 'missing_key'
                WHEN cost_eur IS NULL OR isnan(cost_eur) OR conversions IS NULL THEN 'missing_measure'
                WHEN conversions < 0 THEN 'negative_conversions'
                WHEN clicks > impressions OR conversions > clicks THEN 'funnel'
           END AS reason
    FROM ad_facts
) WHERE reason IS NOT NULL
