-- Update-only merge of the snapshot into the dimension.
SELECT d.prof_sk, d.prof_id,
       CASE WHEN ch THEN s_first_name ELSE d.first_name END AS first_name,
       CASE WHEN ch THEN s_middle_initial ELSE d.middle_initial END AS middle_initial,
       CASE WHEN ch THEN s_last_name ELSE d.last_name END AS last_name,
       CASE WHEN ch THEN s_npi ELSE d.npi END AS npi,
       CASE WHEN ch THEN s_spec_cd ELSE d.spec_cd END AS spec_cd,
       CASE WHEN ch THEN s_prof_type ELSE d.prof_type END AS prof_type,
       CASE WHEN ch THEN s_address_line ELSE d.address_line END AS address_line,
       CASE WHEN ch THEN s_city ELSE d.city END AS city,
       CASE WHEN ch THEN s_state ELSE d.state END AS state,
       CASE WHEN ch THEN s_zip ELSE d.zip END AS zip,
       CASE WHEN ch THEN s_status ELSE d.status END AS status,
       CASE WHEN ch THEN s_hash ELSE d.dw_hash END AS dw_hash,
       CAST(d.add_date AS TIMESTAMP) AS add_date,
       CASE WHEN ch THEN TIMESTAMP '2025-01-06 00:00:00' ELSE CAST(d.change_date AS TIMESTAMP) END AS change_date,
       CASE WHEN ch THEN true ELSE d.dirty_flag END AS dirty_flag
FROM (
    SELECT d.*, s.prof_id IS NOT NULL AND (s.first_name IS DISTINCT FROM d.first_name OR s.middle_initial IS DISTINCT FROM d.middle_initial OR s.last_name IS DISTINCT FROM d.last_name OR s.npi IS DISTINCT FROM d.npi OR s.spec_cd IS DISTINCT FROM d.spec_cd OR s.prof_type IS DISTINCT FROM d.prof_type OR s.address_line IS DISTINCT FROM d.address_line OR s.city IS DISTINCT FROM d.city OR s.state IS DISTINCT FROM d.state OR s.zip IS DISTINCT FROM d.zip OR s.status IS DISTINCT FROM d.status) AS ch,
           s.first_name AS s_first_name, s.middle_initial AS s_middle_initial, s.last_name AS s_last_name,
           s.npi AS s_npi, s.spec_cd AS s_spec_cd, s.prof_type AS s_prof_type, s.address_line AS s_address_line,
           s.city AS s_city, s.state AS s_state, s.zip AS s_zip, s.status AS s_status, sha256(concat_ws('|', CAST(s.prof_id AS VARCHAR), s.first_name, s.middle_initial, s.last_name, s.npi, s.spec_cd, s.prof_type, s.address_line, s.city, s.state, s.zip, s.status)) AS s_hash
    FROM prescriber_dim d LEFT JOIN prescribers s ON s.prof_id = d.prof_id
) d
