-- Staged territories with the exact text NULL turned into NULL in the text columns.
SELECT internal_terr_id, nullif(period, 'NULL') AS period, team_id,
       nullif(terr_name, 'NULL') AS terr_name, nullif(terr_id, 'NULL') AS terr_id
FROM territories
