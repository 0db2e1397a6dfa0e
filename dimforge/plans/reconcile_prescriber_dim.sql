-- Rows on which the snapshot and the dimension disagree, as bag differences both ways.
WITH a AS (SELECT prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, count(*) AS n FROM prescribers GROUP BY ALL),
     e AS (SELECT prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, count(*) AS n FROM prescriber_dim GROUP BY ALL),
     j AS (
    SELECT coalesce(a.prof_id, e.prof_id) AS prof_id,
           coalesce(a.first_name, e.first_name) AS first_name, coalesce(a.middle_initial, e.middle_initial) AS middle_initial,
           coalesce(a.last_name, e.last_name) AS last_name, coalesce(a.npi, e.npi) AS npi,
           coalesce(a.spec_cd, e.spec_cd) AS spec_cd, coalesce(a.prof_type, e.prof_type) AS prof_type,
           coalesce(a.address_line, e.address_line) AS address_line, coalesce(a.city, e.city) AS city,
           coalesce(a.state, e.state) AS state, coalesce(a.zip, e.zip) AS zip, coalesce(a.status, e.status) AS status,
           coalesce(a.n, 0) - coalesce(e.n, 0) AS d
    FROM a FULL OUTER JOIN e ON a.prof_id IS NOT DISTINCT FROM e.prof_id
        AND a.first_name IS NOT DISTINCT FROM e.first_name AND a.middle_initial IS NOT DISTINCT FROM e.middle_initial
        AND a.last_name IS NOT DISTINCT FROM e.last_name AND a.npi IS NOT DISTINCT FROM e.npi
        AND a.spec_cd IS NOT DISTINCT FROM e.spec_cd AND a.prof_type IS NOT DISTINCT FROM e.prof_type
        AND a.address_line IS NOT DISTINCT FROM e.address_line AND a.city IS NOT DISTINCT FROM e.city
        AND a.state IS NOT DISTINCT FROM e.state AND a.zip IS NOT DISTINCT FROM e.zip
        AND a.status IS NOT DISTINCT FROM e.status
)
SELECT prof_id, first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status, CASE WHEN d > 0 THEN 'actual_only' ELSE 'expected_only' END AS side, CAST(abs(d) AS BIGINT) AS n
FROM j WHERE d <> 0
