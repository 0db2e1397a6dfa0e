-- Weekly volume and rolling 13-week share of each brand in its market, beside the share of the 13 weeks before.
WITH sold AS (
    SELECT p.market_id, p.brand_id, f.date_id_week AS week, coalesce(f.trx_cnt, 0) AS trx
    FROM rx_fact f JOIN products p USING (internal_prod_id) WHERE f.date_id_week IS NOT NULL
), grid AS (
    SELECT b.market_id, b.brand_id, w.week
    FROM (SELECT DISTINCT market_id, brand_id FROM sold) b JOIN (SELECT DISTINCT market_id, week FROM sold) w ON b.market_id IS NOT DISTINCT FROM w.market_id
), volume AS (
    SELECT g.market_id, g.brand_id, g.week, coalesce(sum(s.trx), 0) AS trx
    FROM grid g LEFT JOIN sold s ON s.market_id IS NOT DISTINCT FROM g.market_id AND s.brand_id IS NOT DISTINCT FROM g.brand_id AND s.week = g.week
    GROUP BY ALL
), sums AS (
    SELECT *, sum(trx) OVER (PARTITION BY market_id, brand_id ORDER BY week RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW) AS trx_13w,
           sum(trx) OVER (PARTITION BY market_id ORDER BY week RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW) AS market_trx_13w,
           sum(trx) OVER (PARTITION BY market_id, brand_id ORDER BY week RANGE BETWEEN INTERVAL 181 DAY PRECEDING AND INTERVAL 91 DAY PRECEDING) AS before,
           sum(trx) OVER (PARTITION BY market_id ORDER BY week RANGE BETWEEN INTERVAL 181 DAY PRECEDING AND INTERVAL 91 DAY PRECEDING) AS market_before
    FROM volume
)
SELECT market_id, brand_id, week, trx, trx_13w, market_trx_13w, CASE WHEN market_trx_13w > 0 THEN trx_13w / market_trx_13w END AS share_13w,
       CASE WHEN market_before > 0 THEN coalesce(before, 0) / market_before END AS prior_share_13w
FROM sums
