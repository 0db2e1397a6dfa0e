-- Prescribers whose specialty code is NOT IN the specialty list, under SQL NULL rules.
SELECT * FROM prescribers WHERE spec_cd NOT IN (SELECT spec_cd FROM specialties)
