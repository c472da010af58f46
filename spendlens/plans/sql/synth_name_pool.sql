-- The name pool: the catalogue's normalised names with the smallest seeded MD5 keys (seed 42).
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
)
SELECT pool_index, campaign_name FROM pool
