-- The weekly fact after all landed rows: exact copies once, summed per prescriber, product, week and channel.
WITH once AS (
    SELECT DISTINCT * REPLACE (upper(channel) AS channel), channel AS as_delivered FROM rx_fact
), keys AS (
    SELECT prof_id, min(prof_sk) AS prof_sk FROM prescriber_dim GROUP BY prof_id
), sums AS (
    SELECT prof_id, internal_prod_id, date_id_week, channel, max(date_id_mth) AS date_id_mth, sum(trx_cnt) AS trx_cnt,
           sum(nrx_cnt) AS nrx_cnt, count(*) AS fact_rows, max(load_ts) AS last_load_ts
    FROM once GROUP BY prof_id, internal_prod_id, date_id_week, channel
)
SELECT s.prof_id, internal_prod_id, date_id_week, channel, date_id_mth, prof_sk, trx_cnt, nrx_cnt, fact_rows, last_load_ts
FROM sums s LEFT JOIN keys k ON k.prof_id = s.prof_id
