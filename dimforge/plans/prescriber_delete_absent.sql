-- Dimension rows whose fingerprint the snapshot still produces.
SELECT prof_sk, prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, dw_hash, CAST(add_date AS TIMESTAMP) AS add_date,
       CAST(change_date AS TIMESTAMP) AS change_date, dirty_flag
FROM prescriber_dim WHERE dw_hash IN (SELECT sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status)) FROM prescribers)
