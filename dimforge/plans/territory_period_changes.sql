-- Current against future territories: added, removed, moved, renamed or the same.
WITH c AS (SELECT *, true AS present FROM territories WHERE period = 'CURR'),
     f AS (SELECT *, true AS present FROM territories WHERE period = 'FUTURE')
SELECT coalesce(c.internal_terr_id, f.internal_terr_id) AS internal_terr_id,
       CASE WHEN c.present IS NULL THEN 'added'
            WHEN f.present IS NULL THEN 'removed'
            WHEN c.team_id IS DISTINCT FROM f.team_id THEN 'moved'
            WHEN c.terr_name IS DISTINCT FROM f.terr_name OR c.terr_id IS DISTINCT FROM f.terr_id THEN 'renamed'
            ELSE 'same' END AS change_type,
       c.team_id AS curr_team_id, f.team_id AS future_team_id,
       c.terr_name AS curr_terr_name, f.terr_name AS future_terr_name
FROM c FULL OUTER JOIN f ON c.internal_terr_id = f.internal_terr_id
