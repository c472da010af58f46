-- Per load batch: rows, rows arriving more than a day after their activity day, share, longest delay.
SELECT batch_id,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * 100.0
           AS late_pct,
       MAX(CAST(CAST(loaded_at AS DATE) - date AS INTEGER)) AS max_delay_days
FROM ad_facts
GROUP BY batch_id
