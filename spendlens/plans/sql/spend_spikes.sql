-- Days with over three times the mean spend of the campaign's spend days in the 28 days before.
WITH days AS (
    SELECT campaign_id, date, CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS cost_eur
    FROM ad_facts WHERE campaign_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), spent AS (SELECT * FROM days WHERE cost_eur IS NOT NULL)
SELECT a.campaign_id, a.date, a.cost_eur,
       CAST(SUM(b.cost_eur) AS DOUBLE) / COUNT(*) AS usual_cost_eur, COUNT(*) AS usual_days
FROM spent a JOIN spent b ON a.campaign_id = b.campaign_id AND b.date BETWEEN a.date - 28 AND a.date - 1
GROUP BY a.campaign_id, a.date, a.cost_eur
HAVING COUNT(*) >= 7 AND SUM(b.cost_eur) > 0 AND a.cost_eur * COUNT(*) > 3 * SUM(b.cost_eur)
