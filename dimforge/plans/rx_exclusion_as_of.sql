-- Fact rows with the teams for which the prescriber's specialty was excluded in the row's week.
WITH asked AS (
    SELECT DISTINCT p.spec_cd, f.date_id_week AS week FROM rx_fact f JOIN prescribers p USING (prof_id)
), latest AS (
    SELECT a.spec_cd, a.week, l.team_id, arg_max(l.action, (l.effective_date, l.log_id)) AS action
    FROM asked a JOIN exclusion_log l ON l.spec_cd = a.spec_cd AND l.effective_date <= a.week
    WHERE l.team_id IS NOT NULL GROUP BY a.spec_cd, a.week, l.team_id
), teams AS (
    SELECT spec_cd, week, list(team_id ORDER BY team_id) AS excluded_teams FROM latest WHERE action = 'SET' GROUP BY spec_cd, week
)
SELECT f.*, p.spec_cd, coalesce(t.excluded_teams, []) AS excluded_teams
FROM rx_fact f LEFT JOIN prescribers p USING (prof_id) LEFT JOIN teams t ON t.spec_cd = p.spec_cd AND t.week = f.date_id_week
