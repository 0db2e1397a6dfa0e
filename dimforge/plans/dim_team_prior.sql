-- How prior-period teams changed between the previous and the latest extract.
WITH dates AS (
    SELECT extract_date, dense_rank() OVER (ORDER BY extract_date DESC) AS rk
    FROM (SELECT DISTINCT extract_date FROM teams WHERE period = 'PRIOR')
), prev AS (
    SELECT t.*, true AS present FROM teams t JOIN dates d USING (extract_date) WHERE t.period = 'PRIOR' AND d.rk = 2
), cur AS (
    SELECT t.*, true AS present FROM teams t JOIN dates d USING (extract_date) WHERE t.period = 'PRIOR' AND d.rk = 1
), j AS (
    SELECT coalesce(c.team_id, p.team_id) AS team_id,
           CASE WHEN p.present IS NULL THEN 'insert'
                WHEN c.present IS NULL THEN 'delete'
                WHEN c.team_name IS DISTINCT FROM p.team_name OR c.group_id IS DISTINCT FROM p.group_id
                  OR c.group_name IS DISTINCT FROM p.group_name OR c.sfa_team_id IS DISTINCT FROM p.sfa_team_id
                  OR c.sfa_team_id_num IS DISTINCT FROM p.sfa_team_id_num
                  OR c.alignment_flag IS DISTINCT FROM p.alignment_flag
                  OR c.alignment_type IS DISTINCT FROM p.alignment_type
                  OR c.team_acronym IS DISTINCT FROM p.team_acronym OR c.launch_date IS DISTINCT FROM p.launch_date
                  OR c.sfa_alignment_flag IS DISTINCT FROM p.sfa_alignment_flag
                  OR c.system_alignment_handle IS DISTINCT FROM p.system_alignment_handle THEN 'update'
                ELSE 'unchanged' END AS change_type,
           CASE WHEN c.present IS NULL THEN p.team_name ELSE c.team_name END AS team_name,
           CASE WHEN c.present IS NULL THEN p.group_id ELSE c.group_id END AS group_id,
           CASE WHEN c.present IS NULL THEN p.group_name ELSE c.group_name END AS group_name,
           CASE WHEN c.present IS NULL THEN p.sfa_team_id ELSE c.sfa_team_id END AS sfa_team_id,
           CASE WHEN c.present IS NULL THEN p.sfa_team_id_num ELSE c.sfa_team_id_num END AS sfa_team_id_num,
           CASE WHEN c.present IS NULL THEN p.alignment_flag ELSE c.alignment_flag END AS alignment_flag,
           CASE WHEN c.present IS NULL THEN p.alignment_type ELSE c.alignment_type END AS alignment_type,
           CASE WHEN c.present IS NULL THEN p.team_acronym ELSE c.team_acronym END AS team_acronym,
           CASE WHEN c.present IS NULL THEN p.launch_date ELSE c.launch_date END AS launch_date,
           CASE WHEN c.present IS NULL THEN p.sfa_alignment_flag ELSE c.sfa_alignment_flag END AS sfa_alignment_flag,
           CASE WHEN c.present IS NULL THEN p.system_alignment_handle ELSE c.system_alignment_handle END
               AS system_alignment_handle
    FROM cur c FULL OUTER JOIN prev p ON c.team_id = p.team_id
)
SELECT *,
       sha256(concat_ws('|', team_id, coalesce(team_name, ''), coalesce(group_id, '0'), coalesce(group_name, ''),
                        coalesce(sfa_team_id, ''), coalesce(sfa_team_id_num, ''), coalesce(alignment_flag, ''),
                        coalesce(alignment_type, ''), coalesce(team_acronym, ''), coalesce(launch_date, ''),
                        coalesce(system_alignment_handle, ''), coalesce(sfa_alignment_flag, ''))) AS dw_hash
FROM j
