-- The stream ends with the alerts that one pass over all calls gives.
SELECT * FROM {{delay_alerts}}
