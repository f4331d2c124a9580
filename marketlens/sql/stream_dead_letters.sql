-- Stream records that cannot be decoded, with the first failing reason.
SELECT sequence_number, arrival_ts, data, reason FROM stream WHERE reason IS NOT NULL
