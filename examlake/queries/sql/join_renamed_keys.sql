-- Storage events and uploads side by side; the upload's content type wins.
SELECT event_id, received_at, bucket_name, object_path, zip_bucket, zip_path, modified_at,
       CASE WHEN zip_path IS NULL THEN e.content_type ELSE z.content_type END AS content_type
FROM (SELECT *, regexp_replace(object_name, '^/', '') AS object_path FROM arrival_events) e
FULL JOIN delivery_zips z ON bucket_name = zip_bucket AND object_path = zip_path
