-- Per exclusion key: insert, update, delete or unchanged against the prior dimension.
WITH prior AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY spec_cd, team_id
                                     ORDER BY internal_exclusion_id) AS rn
        FROM exclusion_dim)
    WHERE rn = 1
), src AS (
    SELECT DISTINCT spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id FROM exclusions
)
SELECT coalesce(s.spec_cd, p.spec_cd) AS spec_cd,
       CASE WHEN s.in_src IS NULL THEN p.team_id ELSE s.team_id END AS team_id,
       CASE WHEN p.in_prior IS NULL THEN 'insert'
            WHEN s.in_src IS NULL THEN 'delete'
            WHEN s.spec_desc IS DISTINCT FROM p.spec_desc OR s.spec_grp_cd IS DISTINCT FROM p.spec_grp_cd
              OR s.spec_grp_desc IS DISTINCT FROM p.spec_grp_desc OR s.move_to_terr IS DISTINCT FROM p.move_to_terr
              OR s.market_id IS DISTINCT FROM p.market_id THEN 'update'
            ELSE 'unchanged' END AS change_type,
       p.internal_exclusion_id
FROM (SELECT *, true AS in_src FROM src) s
FULL OUTER JOIN (SELECT *, true AS in_prior FROM prior) p
  ON s.spec_cd IS NOT DISTINCT FROM p.spec_cd AND s.team_id IS NOT DISTINCT FROM p.team_id
