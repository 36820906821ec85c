-- The gate's decision on each storage event.
-- uses: gated_events
SELECT event_id, received_at, bucket_name, rooted_name, object_path, stem, accepted
FROM gated_events
