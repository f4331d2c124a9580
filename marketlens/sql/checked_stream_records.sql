-- Stream records, one per sequence_number, each with its decoded fields or the first reason it cannot
-- be decoded: not padded base64, not UTF-8, not one JSON object, bad timestamp, bad amount.
SELECT sequence_number, arrival_ts, data,
       CASE WHEN bin IS NULL THEN 'not_base64'
            WHEN txt IS NULL THEN 'not_utf8'
            WHEN obj IS NULL THEN 'not_json'
            WHEN ts IS NOT NULL AND wall IS NULL THEN 'bad_timestamp'
            WHEN amt IS NOT NULL AND TRY_CAST(amt AS DECIMAL(18,2)) IS NULL THEN 'bad_amount' END AS reason,
       coalesce(et, 'UNKNOWN') AS event_type,
       coalesce(uid, 'unknown') AS user_id,
       coalesce(TRY_CAST(amt AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount,
       coalesce(wall, CAST(arrival_ts AS TIMESTAMP)) AS event_ts,
       strftime(coalesce(wall, CAST(arrival_ts AS TIMESTAMP)), '%Y-%m-%d') AS event_date,
       strftime(coalesce(wall, CAST(arrival_ts AS TIMESTAMP)), '%H') AS event_hour
FROM (
  SELECT *,
         CASE WHEN shaped AND try_strptime(m.d, '%Y-%m-%d') IS NOT NULL
                   AND (m.hh = '' OR (TRY_CAST(m.hh AS INT) < 24 AND TRY_CAST(m.mi AS INT) < 60
                                      AND (m.ss = '' OR TRY_CAST(m.ss AS INT) < 60)))
              THEN TRY_CAST(m.d || ' ' || CASE WHEN m.hh = '' THEN '00:00:00'
                                               ELSE m.hh || ':' || m.mi || ':' || CASE WHEN m.ss = '' THEN '00' ELSE m.ss END || m.frac END
                            AS TIMESTAMP) END AS wall
  FROM (
    SELECT *,
           regexp_full_match(ts, '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AS shaped,
           regexp_extract(ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                          ['d', 'rest', 'hh', 'mi', 'secpart', 'ss', 'frac', 'zone']) AS m
    FROM (
      SELECT *,
             json_extract_string(obj, '$.event_type') AS et,
             json_extract_string(obj, '$.user_id') AS uid,
             json_extract_string(obj, '$.amount') AS amt,
             json_extract_string(obj, '$.event_timestamp') AS ts
      FROM (
        SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
        FROM (
          SELECT *, try(decode(bin)) AS txt
          FROM (
            SELECT sequence_number, arrival_ts, data,
                   CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                        THEN try(from_base64(data)) END AS bin
            FROM (SELECT DISTINCT ON (sequence_number) * FROM stream_records)
          )
        )
      )
    )
  )
)
