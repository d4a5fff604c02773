-- Trimmed, lower-cased header names of every .csv export file, with collisions flagged.
WITH h AS (
  SELECT file_name,
         string_split(text, CASE WHEN file_name = 'Combined_dataset.csv'
                                   OR file_name LIKE '%/Combined_dataset.csv' THEN ',' ELSE chr(9) END) AS parts
  FROM listing_files WHERE line_no = 1 AND file_name LIKE '%.csv'),
f AS (
  SELECT file_name, UNNEST(generate_series(1, len(parts))) AS position, UNNEST(parts) AS raw_name FROM h)
SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
       lower(regexp_replace(raw_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS name,
       COUNT(*) OVER (PARTITION BY file_name, lower(regexp_replace(raw_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) > 1 AS collides
FROM f
