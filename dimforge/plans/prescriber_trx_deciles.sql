-- One brand's prescribers in ten volume groups, highest volume first.
WITH totals AS (
    SELECT r.prof_id, sum(r.trx_cnt) AS total_trx
    FROM rx_fact r
    JOIN products p ON r.internal_prod_id = p.internal_prod_id
    WHERE p.brand_name = 'VELORIX' AND r.prof_id IS NOT NULL
      AND r.prof_id IN (SELECT prof_id FROM prescribers WHERE prof_id IS NOT NULL)
    GROUP BY r.prof_id
)
SELECT prof_id, total_trx,
       CAST(11 - ntile(10) OVER (ORDER BY total_trx DESC, prof_id ASC) AS INTEGER) AS decile
FROM totals
WHERE total_trx > 0
