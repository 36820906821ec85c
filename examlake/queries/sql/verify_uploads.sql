-- Each upload's size and digest against its storage events.
SELECT zip_path, size_bytes, z.md5_hash, count(DISTINCT event_id) AS event_count,
       CASE WHEN count(event_id) = 0 THEN 'unannounced'
            WHEN bool_or(object_size = size_text AND e.md5_hash = z.md5_hash) THEN 'verified'
            WHEN bool_or(object_size = size_text AND e.md5_hash IS NULL) THEN 'size_only'
            ELSE 'mismatch' END AS verdict
FROM (
    SELECT zip_bucket, zip_path, octet_length(zip_bytes) AS size_bytes,
           CAST(size_bytes AS VARCHAR) AS size_text, to_base64(unhex(md5(zip_bytes))) AS md5_hash
    FROM delivery_zips
) z
LEFT JOIN arrival_events e
  ON bucket_name = zip_bucket AND regexp_replace(object_name, '^/', '') = zip_path
GROUP BY zip_path, size_bytes, z.md5_hash
