-- Snapshot rows whose key is not yet in the dimension.
SELECT * FROM prescribers WHERE prof_id NOT IN (SELECT prof_id FROM prescriber_dim)
