-- NEW/REPEAT writers of one brand by specialty group.
WITH spans AS (
    SELECT r.prof_id, p.brand_id, min(r.date_id_week) AS f, max(r.date_id_week) AS l
    FROM rx_fact r
    JOIN products p ON r.internal_prod_id = p.internal_prod_id
    WHERE p.brand_name = 'VELORIX' AND r.prof_id IS NOT NULL
      AND r.prof_id IN (SELECT prof_id FROM prescribers WHERE prof_id IS NOT NULL)
    GROUP BY r.prof_id, p.brand_id
), grp AS (
    SELECT spec_cd, min(spec_grp_cd) AS spec_grp_cd FROM specialties WHERE spec_cd IS NOT NULL GROUP BY spec_cd
)
SELECT g.spec_grp_cd,
       CASE WHEN s.f = s.l THEN 'NEW' WHEN s.f < s.l THEN 'REPEAT' END AS writer_type,
       count(*) AS writers
FROM spans s
LEFT JOIN prescribers pr ON pr.prof_id = s.prof_id
LEFT JOIN grp g ON g.spec_cd = pr.spec_cd
GROUP BY 1, 2
