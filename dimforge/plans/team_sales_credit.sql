-- Weekly volume per sales team and brand; each fact row asks anew which teams held the prescriber's territories that day.
WITH fact AS (
    SELECT row_number() OVER () AS n, f.prof_id, p.brand_id, f.date_id_week AS week, f.trx_cnt
    FROM rx_fact f JOIN products p USING (internal_prod_id)
), asked AS (
    SELECT DISTINCT f.prof_id, f.week, a.internal_terr_id
    FROM fact f JOIN alignments a ON a.prof_id = f.prof_id AND f.week >= a.start_date AND (a.end_date IS NULL OR f.week <= a.end_date)
), holders AS (
    SELECT a.prof_id, a.week, m.team_id
    FROM asked a JOIN territory_moves m ON m.internal_terr_id = a.internal_terr_id AND m.effective_date <= a.week
    QUALIFY row_number() OVER (PARTITION BY a.prof_id, a.week, a.internal_terr_id ORDER BY m.effective_date DESC, m.move_id DESC) = 1
), teams AS (
    SELECT DISTINCT h.*, s.spec_cd FROM holders h LEFT JOIN prescribers s USING (prof_id) WHERE team_id IS NOT NULL
), ruled AS (
    SELECT t.prof_id, t.week, t.team_id, l.action
    FROM teams t JOIN exclusion_log l ON l.spec_cd = t.spec_cd AND l.team_id = t.team_id AND l.effective_date <= t.week
    QUALIFY row_number() OVER (PARTITION BY t.prof_id, t.week, t.team_id ORDER BY l.effective_date DESC, l.log_id DESC) = 1
), shares AS (
    SELECT t.team_id, f.*, coalesce(r.action = 'SET', false) AS excluded
    FROM fact f LEFT JOIN teams t ON t.prof_id = f.prof_id AND t.week = f.week
    LEFT JOIN ruled r ON r.prof_id = t.prof_id AND r.week = t.week AND r.team_id = t.team_id
)
SELECT team_id, brand_id, week, coalesce(sum(trx_cnt) FILTER (NOT excluded), 0) AS credited_trx,
       coalesce(sum(trx_cnt) FILTER (excluded), 0) AS excluded_trx, count(DISTINCT prof_id) FILTER (NOT excluded) AS credited_prescribers
FROM shares GROUP BY team_id, brand_id, week
