-- Fact rows per reason.
WITH c AS (
WITH r AS (
    SELECT f.*,
        CASE WHEN f.prof_id IS NULL THEN 'null_prescriber'
             WHEN f.prof_id NOT IN (SELECT prof_id FROM prescribers WHERE prof_id IS NOT NULL) THEN 'unknown_prescriber'
             WHEN f.internal_prod_id IS NULL THEN 'null_product'
             WHEN f.internal_prod_id NOT IN (SELECT internal_prod_id FROM products) THEN 'unknown_product'
             WHEN f.date_id_week IS NULL OR f.date_id_mth IS NULL THEN 'null_period'
             WHEN f.trx_cnt IS NULL OR f.nrx_cnt IS NULL OR f.trx_cnt < 0 OR f.nrx_cnt < 0 THEN 'bad_count'
        END AS early
    FROM rx_fact f
)
SELECT prof_id, internal_prod_id, date_id_week, date_id_mth, trx_cnt, nrx_cnt, channel, load_ts,
       coalesce(early, CASE WHEN row_number() OVER (
           PARTITION BY early, prof_id, internal_prod_id, date_id_week, date_id_mth, trx_cnt, nrx_cnt, channel, load_ts
       ) = 1 THEN 'valid' ELSE 'duplicate' END) AS reason
FROM r
)
SELECT reason, count(*) AS fact_rows FROM c GROUP BY reason
