-- Teams of period CURR from the latest extract; fingerprint as 32 raw bytes.
WITH latest AS (
    SELECT * FROM teams
    WHERE period = 'CURR' AND extract_date = (SELECT max(extract_date) FROM teams WHERE period = 'CURR')
), hashed AS (
    SELECT *, sha256(concat_ws('|', team_id, team_name, group_id, group_name, sfa_team_id, sfa_team_id_num,
                                alignment_flag, alignment_type, team_acronym, launch_date, sfa_alignment_flag,
                                system_alignment_handle)) AS h
    FROM latest
)
SELECT CASE WHEN regexp_full_match(team_id, '-?[0-9]+') THEN TRY_CAST(team_id AS DECIMAL(10,0)) END AS team_id,
       team_name,
       CASE WHEN regexp_full_match(group_id, '-?[0-9]+') THEN TRY_CAST(group_id AS DECIMAL(10,0)) END AS group_id,
       group_name,
       nullif(sfa_team_id, '') AS sfa_team_id,
       CASE WHEN regexp_full_match(sfa_team_id_num, '-?[0-9]+') THEN TRY_CAST(sfa_team_id_num AS DECIMAL(10,0)) END
           AS sfa_team_id_num,
       alignment_flag, alignment_type,
       nullif(team_acronym, '') AS team_acronym,
       CAST(coalesce(
           CASE WHEN regexp_full_match(launch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(launch_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(launch_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(launch_date, '%m/%d/%Y') END
       ) AS TIMESTAMP) AS launch_date,
       system_alignment_handle, sfa_alignment_flag,
       unhex(h) AS dw_hash,
       TIMESTAMP '2025-01-06 00:00:00' AS add_date, TIMESTAMP '2025-01-06 00:00:00' AS change_date,
       false AS dirty_flag
FROM hashed
