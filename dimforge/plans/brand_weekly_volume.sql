-- Weekly volume and reach per brand over every delivered fact row of a known product.
SELECT p.brand_id, r.date_id_week AS week,
       sum(r.trx_cnt) AS trx, sum(r.nrx_cnt) AS nrx,
       count(*) AS fact_rows, count(DISTINCT r.prof_id) AS prescribers
FROM rx_fact r
JOIN products p ON r.internal_prod_id = p.internal_prod_id
GROUP BY p.brand_id, r.date_id_week
