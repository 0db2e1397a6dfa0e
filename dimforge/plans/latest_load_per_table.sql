-- Newest succeeded commit per lower-cased table name (greatest load time, then version).
SELECT table_name, version, load_ts, user_name
FROM (
    SELECT lower(table_name) AS table_name, version, load_ts, user_name,
           row_number() OVER (PARTITION BY lower(table_name) ORDER BY load_ts DESC, version DESC) AS rn
    FROM load_history WHERE status = 'SUCCEEDED'
)
WHERE rn = 1
