SELECT * FROM {{hourly_event_counts}}
