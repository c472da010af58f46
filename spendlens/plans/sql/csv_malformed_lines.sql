-- Data lines breaking a parsing rule, with the first rule broken.
WITH cleaned AS (
    SELECT file_name, line_no, line,
           CASE WHEN line_no = 1
                THEN regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', '')
                ELSE regexp_replace(line, '\r+$', '') END AS text
    FROM fact_csv_lines
), split AS (
    -- Commas inside double quotes are hidden before splitting: between the quotes a line is cut
    -- into, every second piece lies inside a quoted field.
    SELECT *,
           CASE WHEN strpos(text, '"') = 0 THEN string_split(text, ',')
                ELSE list_transform(
                    string_split(array_to_string(list_transform(string_split(text, '"'),
                        lambda piece, i: CASE WHEN i % 2 = 0 THEN replace(piece, ',', chr(1)) ELSE piece END), '"'), ','),
                    lambda f: replace(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                                      THEN replace(f[2:-2], '""', '"') ELSE f END, chr(1), ','))
           END AS fields
    FROM cleaned
), headers AS (
    SELECT file_name, fields AS header FROM split WHERE line_no = 1
), bound AS (
    SELECT d.file_name, d.line_no, d.line, len(d.fields) AS n_fields, len(h.header) AS n_header,
           CASE WHEN list_position(h.header, 'campaign_id') > 0 THEN d.fields[list_position(h.header, 'campaign_id')] END AS raw_campaign_id,
           CASE WHEN list_position(h.header, 'campaign_name') > 0 THEN d.fields[list_position(h.header, 'campaign_name')] END AS raw_campaign_name,
           CASE WHEN list_position(h.header, 'channel') > 0 THEN d.fields[list_position(h.header, 'channel')] END AS raw_channel,
           CASE WHEN list_position(h.header, 'impressions') > 0 THEN d.fields[list_position(h.header, 'impressions')] END AS raw_impressions,
           CASE WHEN list_position(h.header, 'clicks') > 0 THEN d.fields[list_position(h.header, 'clicks')] END AS raw_clicks,
           CASE WHEN list_position(h.header, 'conversions') > 0 THEN d.fields[list_position(h.header, 'conversions')] END AS raw_conversions,
           CASE WHEN list_position(h.header, 'cost_eur') > 0 THEN d.fields[list_position(h.header, 'cost_eur')] END AS raw_cost_eur,
           CASE WHEN list_position(h.header, 'date') > 0 THEN d.fields[list_position(h.header, 'date')] END AS raw_date,
           list_contains(h.header, 'campaign_id') AND list_contains(h.header, 'cost_eur')
               AND list_contains(h.header, 'conversions') AS accepted
    FROM split d JOIN headers h ON h.file_name = d.file_name
    WHERE d.line_no > 1 AND d.text <> ''
), typed AS (
    SELECT *,
           NULLIF(raw_campaign_id, '') AS campaign_id,
           NULLIF(raw_campaign_name, '') AS campaign_name,
           NULLIF(raw_channel, '') AS channel,
           CASE WHEN regexp_full_match(trim(raw_impressions), '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(regexp_extract(trim(raw_impressions), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS impressions,
           CASE WHEN regexp_full_match(trim(raw_clicks), '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(regexp_extract(trim(raw_clicks), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS clicks,
           CASE WHEN regexp_full_match(trim(raw_conversions), '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(regexp_extract(trim(raw_conversions), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS conversions,
           CASE WHEN regexp_full_match(trim(raw_cost_eur), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(raw_cost_eur) AS DECIMAL(18,2)) END AS cost_eur,
           CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(raw_date AS DATE) END AS date
    FROM bound
), tagged AS (
    SELECT *,
           CASE WHEN n_fields <> n_header THEN 'fields'
                WHEN (COALESCE(trim(raw_impressions), '') <> '' AND impressions IS NULL)
                  OR (COALESCE(trim(raw_clicks), '') <> '' AND clicks IS NULL)
                  OR (COALESCE(trim(raw_conversions), '') <> '' AND conversions IS NULL)
                  OR (COALESCE(trim(raw_cost_eur), '') <> '' AND cost_eur IS NULL) THEN 'number'
                WHEN COALESCE(raw_date, '') <> '' AND date IS NULL THEN 'date'
           END AS reason
    FROM typed
)
SELECT file_name, line_no, reason FROM tagged WHERE reason IS NOT NULL
