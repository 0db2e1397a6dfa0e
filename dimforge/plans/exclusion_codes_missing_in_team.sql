-- Source exclusions with no prior row of the same team whose code equals theirs or is NULL.
SELECT e.spec_cd, e.spec_desc, e.spec_grp_cd, e.spec_grp_desc, e.move_to_terr, e.team_id, e.market_id
FROM exclusions e
WHERE NOT EXISTS (
    SELECT 1 FROM exclusion_dim d
    WHERE d.team_id IS NOT NULL AND d.team_id = e.team_id
      AND (d.spec_cd = e.spec_cd OR d.spec_cd IS NULL OR e.spec_cd IS NULL)
)
