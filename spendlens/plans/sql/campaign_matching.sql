-- The catalogue campaigns with the most similar name, by comparing every name with every other.
WITH raw AS (
    SELECT campaign_name, NULL AS campaign_id, COUNT(*) AS rows,
           SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2))) AS cost
    FROM ad_facts
    WHERE NOT EXISTS (SELECT 1 FROM campaigns WHERE campaigns.campaign_id = ad_facts.campaign_id)
    GROUP BY campaign_name
    UNION ALL
    SELECT campaign_name, campaign_id, 0, NULL FROM campaigns
), named AS (
    SELECT * REPLACE (lower(translate(replace(replace(
               trim(campaign_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)),
               ',', ''), '.', ''), ' -', '__')) AS campaign_name)
    FROM raw
), pieces AS (
    SELECT *, list_distinct(list_transform(range(1, greatest(length(campaign_name) - 1, 2)), lambda i: substring(campaign_name, i, 3))) AS p
    FROM named
    WHERE campaign_name <> ''
), wanted AS (
    SELECT campaign_name, any_value(p) AS p, SUM(rows) AS rows, SUM(cost) AS cost FROM pieces WHERE rows > 0 GROUP BY campaign_name
), pairs AS (
    SELECT w.campaign_name, c.campaign_id, len(list_intersect(w.p, c.p)) AS shared,
           shared / (len(w.p) + len(c.p) - shared)::DOUBLE AS similarity
    FROM wanted w, pieces c
    WHERE c.campaign_id IS NOT NULL
), best AS (
    SELECT campaign_name, similarity, COUNT(*) AS candidates, MIN(campaign_id) AS campaign_id
    FROM pairs
    WHERE similarity >= 0.8
    GROUP BY campaign_name, similarity
    QUALIFY row_number() OVER (PARTITION BY campaign_name ORDER BY similarity DESC) = 1
)
SELECT campaign_name, CASE WHEN candidates = 1 THEN best.campaign_id END AS campaign_id, similarity,
       COALESCE(candidates, 0) AS candidates, CAST(rows AS BIGINT) AS rows, CAST(cost AS DECIMAL(28,2)) AS total_cost_eur
FROM wanted LEFT JOIN best USING (campaign_name)
