-- Decoded stream events, one per sequence_number.
SELECT sequence_number, arrival_ts, event_type, user_id, amount, event_ts, event_date, event_hour
FROM stream WHERE reason IS NULL
