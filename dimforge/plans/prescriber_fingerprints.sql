-- The three fingerprint recipes per prescriber.
SELECT prof_id,
       sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status)) AS hash_skip_nulls,
       sha256(concat_ws('|', CAST(prof_id AS VARCHAR), coalesce(first_name, ''), coalesce(middle_initial, ''),
              coalesce(last_name, ''), coalesce(npi, ''), coalesce(spec_cd, ''), coalesce(prof_type, ''),
              coalesce(address_line, ''), coalesce(city, ''), coalesce(state, ''), coalesce(zip, ''),
              coalesce(status, ''))) AS hash_fill_nulls,
       sha256('|' || CAST(prof_id AS VARCHAR) || first_name || middle_initial || last_name || npi || spec_cd
              || prof_type || address_line || city || state || zip || status) AS hash_concat,
       unhex(sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status))) AS hash_bytes,
       encode(sha256(concat_ws('|', CAST(prof_id AS VARCHAR), first_name, middle_initial, last_name, npi, spec_cd, prof_type, address_line, city, state, zip, status))) AS hash_text_bytes
FROM prescribers
