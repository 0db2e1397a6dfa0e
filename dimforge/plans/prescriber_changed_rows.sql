-- Snapshot rows already in the dimension whose fingerprint differs from the stored one.
SELECT s.prof_id, s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status, sha256(concat_ws('|', CAST(s.prof_id AS VARCHAR), s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status)) AS dw_hash
FROM prescribers s JOIN prescriber_dim d ON s.prof_id = d.prof_id
WHERE sha256(concat_ws('|', CAST(s.prof_id AS VARCHAR), s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status)) IS DISTINCT FROM d.dw_hash
