-- Newest file date per landing feed; undated files are feeds of their own.
WITH f AS (
    SELECT DISTINCT path,
           regexp_extract(path, '[^/]*$') AS name,
           CASE WHEN strpos(path, '/') > 0 THEN regexp_replace(path, '/[^/]*$', '') END AS folder
    FROM landing_files
), d AS (
    SELECT *, nullif(regexp_extract(name, '([0-9]{8})', 1), '') AS file_date FROM f
)
SELECT CASE WHEN file_date IS NULL THEN path
            WHEN folder IS NULL THEN regexp_replace(name, '[0-9]{8}.*$', '.csv')
            ELSE folder || '/' || regexp_replace(name, '[0-9]{8}.*$', '.csv') END AS feed,
       max(file_date) AS latest_date
FROM d GROUP BY 1
