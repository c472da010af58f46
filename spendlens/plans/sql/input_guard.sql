-- Per export file: non-blank lines after the header; plus the absent input.
SELECT file_name AS input,
       COUNT(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r+$', '') <> '') > 0 AS loaded,
       CAST(COUNT(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r+$', '') <> '') AS BIGINT)
           AS row_count
FROM fact_csv_lines GROUP BY file_name
UNION ALL
SELECT 'missing_input', FALSE, CAST(NULL AS BIGINT)
