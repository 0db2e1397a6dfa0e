-- Previous-extract prior teams whose filled-NULL fingerprint the latest extract no longer produces.
WITH dates AS (
    SELECT extract_date, dense_rank() OVER (ORDER BY extract_date DESC) AS rk
    FROM (SELECT DISTINCT extract_date FROM teams WHERE period = 'PRIOR')
), h AS (
    SELECT d.rk, team_id, team_name, group_id, group_name, sfa_team_id, sfa_team_id_num, alignment_flag,
           alignment_type, team_acronym, launch_date, sfa_alignment_flag, system_alignment_handle,
           sha256(concat_ws('|', team_id, coalesce(team_name, ''), coalesce(group_id, '0'), coalesce(group_name, ''),
                            coalesce(sfa_team_id, ''), coalesce(sfa_team_id_num, ''), coalesce(alignment_flag, ''),
                            coalesce(alignment_type, ''), coalesce(team_acronym, ''), coalesce(launch_date, ''),
                            coalesce(system_alignment_handle, ''), coalesce(sfa_alignment_flag, ''))) AS dw_hash
    FROM teams t JOIN dates d USING (extract_date)
    WHERE t.period = 'PRIOR'
)
SELECT team_id, team_name, group_id, group_name, sfa_team_id, sfa_team_id_num, alignment_flag, alignment_type,
       team_acronym, launch_date, sfa_alignment_flag, system_alignment_handle, dw_hash
FROM h
WHERE rk = 2 AND dw_hash NOT IN (SELECT dw_hash FROM h WHERE rk = 1)
