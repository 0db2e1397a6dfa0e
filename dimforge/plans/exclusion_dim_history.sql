-- Each exclusion state with every unbroken run of extracts that hold it, and how its key stood before.
WITH dates AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS seq FROM (SELECT DISTINCT extract_date FROM exclusion_extracts)
), states AS (
    SELECT DISTINCT seq, spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id
    FROM exclusion_extracts JOIN dates USING (extract_date)
), runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id ORDER BY seq) AS run
    FROM states
), spans AS (
    SELECT spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id, min(seq) AS first_seq, max(seq) AS last_seq
    FROM runs GROUP BY spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id, run
)
SELECT s.spec_cd, s.spec_desc, s.spec_grp_cd, s.spec_grp_desc, s.move_to_terr, s.team_id, s.market_id,
       f.extract_date AS valid_from, t.extract_date AS valid_to,
       CASE (SELECT max(k.seq) FROM states k WHERE k.spec_cd IS NOT DISTINCT FROM s.spec_cd AND k.team_id IS NOT DISTINCT FROM s.team_id AND k.seq < s.first_seq)
            WHEN s.first_seq - 1 THEN 'changed' ELSE
            CASE WHEN EXISTS (SELECT 1 FROM states k WHERE k.spec_cd IS NOT DISTINCT FROM s.spec_cd AND k.team_id IS NOT DISTINCT FROM s.team_id AND k.seq < s.first_seq)
                 THEN 'returned' ELSE 'new' END END AS started_as
FROM spans s JOIN dates f ON f.seq = s.first_seq LEFT JOIN dates t ON t.seq = s.last_seq + 1
