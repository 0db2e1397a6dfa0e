-- Per brand and first week: how many prescribers started, and how many wrote in that week only.
WITH spans AS (
    SELECT p.brand_id, r.prof_id, min(r.date_id_week) AS first_rx_week, max(r.date_id_week) AS last_rx_week
    FROM rx_fact r
    JOIN products p ON r.internal_prod_id = p.internal_prod_id
    WHERE r.prof_id IS NOT NULL
      AND r.prof_id IN (SELECT prof_id FROM prescribers WHERE prof_id IS NOT NULL)
    GROUP BY p.brand_id, r.prof_id
)
SELECT brand_id, first_rx_week AS week, count(*) AS new_writers,
       count(*) FILTER (WHERE first_rx_week = last_rx_week) AS still_single_week
FROM spans
WHERE first_rx_week IS NOT NULL
GROUP BY brand_id, first_rx_week
