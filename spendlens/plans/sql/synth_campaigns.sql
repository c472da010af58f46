-- Synthetic facts, seed 42, end date 2025-01-01, 1,500,000 rows.
WITH names AS (
    SELECT DISTINCT
           replace(replace(replace(replace(campaign_name, ',', ''), '.', ''), ' ', '_'), '-', '_')
               AS campaign_name
    FROM campaigns WHERE campaign_name IS NOT NULL
), keyed AS (
    SELECT campaign_name,
           CAST('0x' || substr(md5('42:name_pool:' || campaign_name), 1, 15) AS BIGINT) AS key
    FROM names WHERE campaign_name <> ''
), size AS (
    SELECT LEAST(100, 1500000) AS entries,
           1500000 AS rows
), ranked AS (
    SELECT campaign_name, row_number() OVER (ORDER BY key, campaign_name) - 1 AS rank FROM keyed
), chosen AS (
    SELECT * FROM ranked WHERE rank < (SELECT entries FROM size)
), pool AS (
    SELECT CAST(i AS INTEGER) AS pool_index, chosen.campaign_name
    FROM range(0, (SELECT entries FROM size)) r(i)
    JOIN chosen ON chosen.rank = i % (SELECT COUNT(*) FROM chosen)
), ids AS (
    SELECT range AS campaign_id FROM range(0, (SELECT rows FROM size))
), draws AS (
    SELECT campaign_id,
           CAST('0x' || substr(md5('42:campaign_name:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_name,
           CAST('0x' || substr(md5('42:channel:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_channel,
           CAST('0x' || substr(md5('42:impressions:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_impressions,
           CAST('0x' || substr(md5('42:clicks:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_clicks,
           CAST('0x' || substr(md5('42:conversions:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_conversions,
           CAST('0x' || substr(md5('42:cost_eur:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_cost,
           CAST('0x' || substr(md5('42:date:' || CAST(campaign_id AS VARCHAR)), 1, 15) AS BIGINT) AS d_date
    FROM ids
), funnel AS (
    SELECT *, 1000 + d_impressions % 499000 AS impressions FROM draws
), funnel2 AS (
    SELECT *, 10 + d_clicks % (impressions - 9) AS clicks FROM funnel
), facts AS (
    SELECT f.campaign_id, p.campaign_name,
           list_extract(['Search', 'Display', 'Social', 'Video'], CAST(f.d_channel % 4 AS INTEGER) + 1) AS channel,
           CAST(f.impressions AS BIGINT) AS impressions,
           CAST(f.clicks AS BIGINT) AS clicks,
           CAST(1 + f.d_conversions % f.clicks AS BIGINT) AS conversions,
           CAST((10000 + f.d_cost % 990001) / 100.0 AS DECIMAL(18,2)) AS cost_eur,
           CAST(DATE '2000-01-01' + CAST(f.d_date % (DATE '2025-01-01' - DATE '2000-01-01') AS INTEGER) AS DATE) AS date
    FROM funnel2 f JOIN pool p ON p.pool_index = f.d_name % (SELECT entries FROM size)
)
SELECT * FROM facts
