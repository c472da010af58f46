-- Usable rows with uniform names, channels and cents, each delivery once with its earliest arrival.
WITH usable AS (
    SELECT campaign_id, translate(replace(replace(campaign_name, ',', ''), '.', ''), ' -', '__') AS campaign_name,
           NULLIF(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS channel,
           impressions, clicks, conversions, CAST(cost_eur AS DECIMAL(18,2)) AS cost_eur, date, loaded_at, batch_id
    FROM ad_facts
    WHERE campaign_id IS NOT NULL AND NOT isnan(cost_eur) AND conversions >= 0
      AND COALESCE(clicks <= impressions, TRUE) AND COALESCE(conversions <= clicks, TRUE)
), uniform AS (
    SELECT * REPLACE (CASE WHEN lower(channel) IN ('search', 'display', 'social', 'video')
                           THEN upper(channel[1]) || lower(channel[2:]) ELSE channel END AS channel)
    FROM usable
)
SELECT * FROM uniform
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, campaign_name, channel, impressions, clicks, conversions, cost_eur, date
    ORDER BY loaded_at NULLS FIRST, batch_id NULLS FIRST) = 1
