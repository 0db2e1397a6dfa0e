-- Weekly volumes per brand and prescriber over distinct fact rows without a defect.
SELECT q.brand_id, f.prof_id, p.npi, p.last_name, p.city, f.date_id_week,
       sum(f.trx_cnt) AS trx_cnt, sum(f.nrx_cnt) AS nrx_cnt
FROM (SELECT DISTINCT * FROM rx_fact) f
JOIN products q USING (internal_prod_id)
JOIN prescribers p ON p.prof_id = f.prof_id
WHERE f.date_id_week IS NOT NULL AND f.date_id_mth IS NOT NULL AND f.trx_cnt >= 0 AND f.nrx_cnt >= 0
GROUP BY ALL
