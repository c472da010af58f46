-- Cost per conversion per campaign and month, with the change from the campaign's previous month.
WITH totals AS (
    SELECT campaign_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END
                         AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_cost_eur,
           CAST(SUM(conversions) AS BIGINT) AS total_conversions
    FROM ad_facts
    GROUP BY campaign_id, CAST(date_trunc('month', date) AS DATE)
), metrics AS (
    SELECT *, CASE WHEN total_conversions > 0
                   THEN CAST(total_cost_eur AS DOUBLE) / CAST(total_conversions AS DOUBLE) END
                  AS cost_per_conversion_eur
    FROM totals
), trend AS (
    SELECT *, CASE WHEN month IS NOT NULL THEN
                   lag(cost_per_conversion_eur) OVER (PARTITION BY campaign_id, month IS NOT NULL ORDER BY month)
              END AS previous_cost_per_conversion_eur
    FROM metrics
)
SELECT campaign_id, month, total_cost_eur, total_conversions, cost_per_conversion_eur,
       previous_cost_per_conversion_eur,
       CASE WHEN previous_cost_per_conversion_eur <> 0
            THEN (cost_per_conversion_eur - previous_cost_per_conversion_eur)
                 / abs(previous_cost_per_conversion_eur) * 100.0 END AS change_pct
FROM trend
