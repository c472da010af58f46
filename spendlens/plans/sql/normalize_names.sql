-- Campaign names with commas and full stops removed and spaces and hyphens as underscores.
SELECT campaign_id, campaign_name,
       replace(replace(replace(replace(campaign_name, ',', ''), '.', ''), ' ', '_'), '-', '_')
           AS normalized_name
FROM campaigns
