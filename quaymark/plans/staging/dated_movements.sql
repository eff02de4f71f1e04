-- Each movement on a calendar day once, with that day's periods.
SELECT DISTINCT m.*, d.year, d.quarter, d.month
FROM fact_cargo_movements m JOIN {{calendar_build}} d USING (date_key)
