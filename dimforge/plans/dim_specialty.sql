-- Specialty dimension rebuilt from the raw rows.
SELECT 9999999 + row_number() OVER (ORDER BY spec_cd NULLS FIRST, spec_desc NULLS FIRST, spec_grp_cd NULLS FIRST,
                                    spec_grp_desc NULLS FIRST, update_date NULLS FIRST, update_user NULLS FIRST) AS spec_id,
       spec_cd, spec_desc, spec_grp_cd, spec_grp_desc,
       try_strptime(regexp_replace(trim(update_date), '\s+', ' ', 'g'), '%b %d %Y %I:%M%p') AS update_date,
       update_user,
       CAST(NULL AS VARCHAR) AS spec_grp_sfa_desc, CAST(NULL AS VARCHAR) AS spec_grp_sfa_cd,
       CAST(NULL AS VARCHAR) AS custom_spec_grp_desc,
       sha256('|' || spec_cd || spec_desc || spec_grp_cd || spec_grp_desc || update_date || update_user) AS dw_hash,
       TIMESTAMP '2025-01-06 00:00:00' AS add_date, TIMESTAMP '2025-01-06 00:00:00' AS change_date,
       false AS dirty_flag
FROM specialties
