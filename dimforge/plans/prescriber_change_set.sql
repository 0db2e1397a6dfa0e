-- Each prescriber key classed insert, update, delete or unchanged.
SELECT coalesce(s.prof_id, d.prof_id) AS prof_id,
       CASE WHEN d.prof_id IS NULL THEN 'insert' WHEN s.prof_id IS NULL THEN 'delete'
            WHEN s.first_name IS DISTINCT FROM d.first_name OR s.middle_initial IS DISTINCT FROM d.middle_initial OR s.last_name IS DISTINCT FROM d.last_name OR s.npi IS DISTINCT FROM d.npi OR s.spec_cd IS DISTINCT FROM d.spec_cd OR s.prof_type IS DISTINCT FROM d.prof_type OR s.address_line IS DISTINCT FROM d.address_line OR s.city IS DISTINCT FROM d.city OR s.state IS DISTINCT FROM d.state OR s.zip IS DISTINCT FROM d.zip OR s.status IS DISTINCT FROM d.status THEN 'update' ELSE 'unchanged' END AS change_type,
       d.prof_sk,
       CASE WHEN s.prof_id IS NULL THEN d.first_name ELSE s.first_name END AS first_name,
       CASE WHEN s.prof_id IS NULL THEN d.middle_initial ELSE s.middle_initial END AS middle_initial,
       CASE WHEN s.prof_id IS NULL THEN d.last_name ELSE s.last_name END AS last_name,
       CASE WHEN s.prof_id IS NULL THEN d.npi ELSE s.npi END AS npi,
       CASE WHEN s.prof_id IS NULL THEN d.spec_cd ELSE s.spec_cd END AS spec_cd,
       CASE WHEN s.prof_id IS NULL THEN d.prof_type ELSE s.prof_type END AS prof_type,
       CASE WHEN s.prof_id IS NULL THEN d.address_line ELSE s.address_line END AS address_line,
       CASE WHEN s.prof_id IS NULL THEN d.city ELSE s.city END AS city,
       CASE WHEN s.prof_id IS NULL THEN d.state ELSE s.state END AS state,
       CASE WHEN s.prof_id IS NULL THEN d.zip ELSE s.zip END AS zip,
       CASE WHEN s.prof_id IS NULL THEN d.status ELSE s.status END AS status
FROM prescribers s FULL OUTER JOIN prescriber_dim d ON s.prof_id = d.prof_id
