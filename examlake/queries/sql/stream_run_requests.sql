-- Each announced version of a delivery.
-- uses: gated_events
SELECT DISTINCT bucket_name, object_path, object_version FROM gated_events WHERE accepted
