-- Errors, validity and status code of every upload notice (landing buckets start with lake-).
WITH parsed AS (
  SELECT *,
         regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                        ['d', 'rest', 'hh', 'mi', 'secpart', 'ss', 'frac', 'zone']) AS p,
         regexp_full_match("timestamp", '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AS shaped
  FROM file_arrivals
), checked AS (
  SELECT arrival_id, bucket, key, "timestamp",
         shaped AND try_strptime(p.d, '%Y-%m-%d') IS NOT NULL
           AND (p.hh = '' OR (TRY_CAST(p.hh AS INT) < 24 AND TRY_CAST(p.mi AS INT) < 60 AND (p.ss = '' OR TRY_CAST(p.ss AS INT) < 60))) AS iso
  FROM parsed
), errs AS (
  SELECT arrival_id, list_filter([
    CASE WHEN bucket IS NULL OR bucket = '' THEN 'Missing required field: bucket' END,
    CASE WHEN key IS NULL OR key = '' THEN 'Missing required field: key' END,
    CASE WHEN "timestamp" IS NULL OR "timestamp" = '' THEN 'Missing required field: timestamp' END,
    CASE WHEN bucket <> '' AND NOT starts_with(bucket, 'lake-')
         THEN 'Invalid bucket name: must start with lake- (got: ' || bucket || ')' END,
    CASE WHEN key <> '' AND NOT (starts_with(key, 'transactions/') OR starts_with(key, 'shipments/') OR starts_with(key, 'sellers/'))
         THEN 'Invalid key prefix: must start with transactions/, shipments/, or sellers/ (got: ' || key || ')' END,
    CASE WHEN "timestamp" <> '' AND NOT coalesce(iso, false) THEN 'Invalid timestamp format: ' || "timestamp" END
  ], lambda x: x IS NOT NULL) AS errors
  FROM checked
)
SELECT arrival_id, len(errors) = 0 AS valid, CASE WHEN len(errors) = 0 THEN 200 ELSE 400 END AS status_code, errors
FROM errs
