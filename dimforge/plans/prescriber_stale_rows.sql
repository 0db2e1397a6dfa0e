-- Dimension rows whose fingerprint the snapshot no longer produces.
SELECT prof_sk, prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, dw_hash, CAST(add_date AS TIMESTAMP) AS add_date,
       CAST(change_date AS TIMESTAMP) AS change_date, dirty_flag
FROM prescriber_dim d
WHERE dw_hash IS NULL OR NOT EXISTS (SELECT 1 FROM prescribers s WHERE sha256(concat_ws('|', CAST(s.prof_id AS VARCHAR), s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status)) = d.dw_hash)
