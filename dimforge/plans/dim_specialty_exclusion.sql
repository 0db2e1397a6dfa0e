-- Exclusion dimension after syncing with today's source, renumbered by team (as text, descending) and code.
WITH prior AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY spec_cd, team_id
                                     ORDER BY internal_exclusion_id) AS rn
        FROM exclusion_dim)
    WHERE rn = 1
), src AS (
    SELECT DISTINCT spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id FROM exclusions
), joined AS (
    SELECT s.*, p.change_date AS prior_change, p.spec_desc AS p_desc, p.spec_grp_cd AS p_grp,
           p.spec_grp_desc AS p_grp_desc, p.move_to_terr AS p_move, p.market_id AS p_market,
           p.internal_exclusion_id IS NOT NULL AS in_prior
    FROM src s
    LEFT JOIN prior p ON s.spec_cd IS NOT DISTINCT FROM p.spec_cd AND s.team_id IS NOT DISTINCT FROM p.team_id
), typed AS (
    SELECT *,
           CASE WHEN NOT in_prior THEN 'insert'
                WHEN spec_desc IS DISTINCT FROM p_desc OR spec_grp_cd IS DISTINCT FROM p_grp
                  OR spec_grp_desc IS DISTINCT FROM p_grp_desc OR move_to_terr IS DISTINCT FROM p_move
                  OR market_id IS DISTINCT FROM p_market THEN 'update'
                ELSE 'unchanged' END AS kind
    FROM joined
)
SELECT CAST(9999999 + row_number() OVER (ORDER BY team_id DESC NULLS LAST, spec_cd ASC NULLS FIRST) AS VARCHAR)
           AS internal_exclusion_id,
       spec_cd, spec_desc, spec_grp_cd, spec_grp_desc, move_to_terr, team_id, market_id,
       sha256('|' || spec_cd || spec_desc || spec_grp_cd || spec_grp_desc || move_to_terr || team_id || market_id) AS dw_hash,
       CASE WHEN kind = 'insert' THEN TIMESTAMP '2025-01-06 00:00:00' END AS add_date,
       CASE WHEN kind = 'unchanged' THEN CAST(try_strptime(prior_change, '%Y-%m-%d') AS TIMESTAMP)
            ELSE TIMESTAMP '2025-01-06 00:00:00' END AS change_date,
       false AS dirty_flag
FROM typed
