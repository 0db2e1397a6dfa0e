-- The dimension plus snapshot prescribers it lacks, marked dirty and without a surrogate key.
SELECT prof_sk, prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, dw_hash, CAST(add_date AS TIMESTAMP) AS add_date,
       CAST(change_date AS TIMESTAMP) AS change_date, dirty_flag
FROM prescriber_dim
UNION ALL
SELECT CAST(NULL AS BIGINT), prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status)), TIMESTAMP '2025-01-06 00:00:00', TIMESTAMP '2025-01-06 00:00:00', true
FROM prescribers WHERE prof_id NOT IN (SELECT prof_id FROM prescriber_dim)
