-- Latest current-period rows numbered within each team name.
WITH latest AS (
    SELECT * FROM teams
    WHERE period = 'CURR' AND extract_date = (SELECT max(extract_date) FROM teams WHERE period = 'CURR')
), n AS (
    SELECT row_id, team_id, team_name,
           CAST(row_number() OVER (PARTITION BY team_name ORDER BY
               CASE WHEN regexp_full_match(team_id, '-?[0-9]+') THEN TRY_CAST(team_id AS DECIMAL(38,0)) END ASC NULLS LAST,
               row_id ASC) AS INTEGER) AS rn
    FROM latest
)
SELECT row_id, team_id, team_name, rn, rn = 1 AS is_first FROM n
