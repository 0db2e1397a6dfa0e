-- Gap-free surrogate keys in prescriber order.
SELECT prof_id, 9999999 + row_number() OVER (ORDER BY prof_id) AS prof_sk FROM prescribers
