-- Per export file and required column: whether the file's header names it exactly.
WITH headers AS (
    SELECT file_name,
           string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', ''), ',')
               AS header
    FROM fact_csv_lines WHERE line_no = 1
)
SELECT h.file_name, r.column_name, list_contains(h.header, r.column_name) AS present
FROM headers h
CROSS JOIN (VALUES ('campaign_id'), ('cost_eur'), ('conversions')) r(column_name)
