-- Placements that run on each day of 2023 to 2025, per publisher.
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), flights AS (
    SELECT DISTINCT media_id, publisher, flight_start_date AS s, flight_end_date AS e FROM media_plan
)
SELECT p.publisher, d.day, count(f.s) AS placements
FROM (SELECT DISTINCT publisher FROM media_plan) p CROSS JOIN days d
LEFT JOIN flights f ON f.publisher IS NOT DISTINCT FROM p.publisher AND f.s <= d.day AND (f.e IS NULL OR (f.e >= d.day AND f.e >= f.s))
GROUP BY p.publisher, d.day
