-- The day after which each campaign's cost per conversion shifted for good, from running excesses in whole numbers.
WITH days AS (
    SELECT campaign_id, date, COALESCE(SUM(conversions), 0)::HUGEINT AS n,
           COALESCE(SUM(CAST(CASE WHEN isnan(cost_eur) OR isinf(cost_eur) THEN NULL ELSE cost_eur END AS DECIMAL(18,2))) * 100, 0)::HUGEINT AS c
    FROM ad_facts
    WHERE campaign_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), excesses AS (
    SELECT *, c * all_n - all_c * n AS excess
    FROM (SELECT *, (SUM(n) OVER w)::HUGEINT AS all_n, (SUM(c) OVER w)::HUGEINT AS all_c FROM days WINDOW w AS (PARTITION BY campaign_id))
    WHERE all_n > 0
), running AS (
    SELECT *, abs((SUM(excess) OVER o)::HUGEINT) AS distance, lead(date) OVER o AS changed_on,
           (SUM(c) OVER o)::HUGEINT AS old_c, (SUM(n) OVER o)::HUGEINT AS old_n,
           sqrt(SUM(excess::DOUBLE * excess::DOUBLE) OVER (PARTITION BY campaign_id)) AS spread
    FROM excesses WINDOW o AS (PARTITION BY campaign_id ORDER BY date)
)
SELECT campaign_id, changed_on, distance::DOUBLE / spread AS strength, distance::DOUBLE / spread > 1.36 AS shifted,
       CASE WHEN old_n > 0 THEN old_c / 100.0::DOUBLE / old_n END AS before_eur,
       CASE WHEN all_n > old_n THEN (all_c - old_c) / 100.0::DOUBLE / (all_n - old_n) END AS after_eur
FROM running
WHERE spread > 0
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY distance DESC, date) = 1
