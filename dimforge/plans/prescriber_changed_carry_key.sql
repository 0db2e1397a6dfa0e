-- Snapshot rows with the dimension's key where the fingerprint changed.
SELECT s.prof_id, s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status, sha256(concat_ws('|', CAST(s.prof_id AS VARCHAR), s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status)) AS dw_hash,
       CASE WHEN sha256(concat_ws('|', CAST(s.prof_id AS VARCHAR), s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status)) <> d.dw_hash THEN d.prof_sk END AS prof_sk
FROM prescribers s LEFT JOIN prescriber_dim d ON s.prof_id = d.prof_id
