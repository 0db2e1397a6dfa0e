-- The prescriber dimension after syncing with today's snapshot; new keys follow the greatest old key.
WITH j AS (
    SELECT s.*, d.prof_sk AS old_sk, d.add_date AS old_add, d.change_date AS old_change, d.prof_id IS NOT NULL AS known,
           d.prof_id IS NOT NULL AND NOT (s.first_name IS DISTINCT FROM d.first_name OR s.middle_initial IS DISTINCT FROM d.middle_initial OR s.last_name IS DISTINCT FROM d.last_name OR s.npi IS DISTINCT FROM d.npi OR s.spec_cd IS DISTINCT FROM d.spec_cd OR s.prof_type IS DISTINCT FROM d.prof_type OR s.address_line IS DISTINCT FROM d.address_line OR s.city IS DISTINCT FROM d.city OR s.state IS DISTINCT FROM d.state OR s.zip IS DISTINCT FROM d.zip OR s.status IS DISTINCT FROM d.status) AS same
    FROM prescribers s LEFT JOIN prescriber_dim d ON s.prof_id = d.prof_id
)
SELECT CASE WHEN known THEN old_sk
            ELSE (SELECT coalesce(max(prof_sk) + 1, 10000000) FROM prescriber_dim)
                 + row_number() OVER (PARTITION BY known ORDER BY prof_id) - 1 END AS prof_sk,
       prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status,
       sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status)) AS dw_hash,
       CASE WHEN known THEN CAST(old_add AS TIMESTAMP) ELSE TIMESTAMP '2025-01-06 00:00:00' END AS add_date,
       CASE WHEN same THEN CAST(old_change AS TIMESTAMP) ELSE TIMESTAMP '2025-01-06 00:00:00' END AS change_date,
       false AS dirty_flag
FROM j
