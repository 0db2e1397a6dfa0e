-- The prescriber dimension rebuilt from the snapshot alone.
SELECT 9999999 + row_number() OVER (ORDER BY prof_id) AS prof_sk, prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status)) AS dw_hash,
       TIMESTAMP '2025-01-06 00:00:00' AS add_date, TIMESTAMP '2025-01-06 00:00:00' AS change_date, false AS dirty_flag
FROM prescribers
