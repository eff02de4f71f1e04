SELECT DISTINCT *, make_timestamp(epoch_us(event_timestamp))::DATE AS event_date FROM ops_container_event
