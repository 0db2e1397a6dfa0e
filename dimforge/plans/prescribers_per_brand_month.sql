-- Distinct prescribers per brand and month.
SELECT p.brand_id, r.date_id_mth AS month, count(DISTINCT r.prof_id) AS prescribers
FROM rx_fact r
JOIN products p ON r.internal_prod_id = p.internal_prod_id
GROUP BY p.brand_id, r.date_id_mth
