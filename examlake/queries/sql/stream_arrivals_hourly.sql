-- Events and bytes per hour of creation and folder.
SELECT CASE WHEN regexp_full_match(
                time_created,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN to_timestamp(floor(epoch(try_cast(time_created AS TIMESTAMPTZ)) / 3600) * 3600)
       END AS hour_start,
       coalesce(lower(regexp_extract(regexp_replace(object_name, '^/', ''), '^([^/]*)/', 1)), '')
           AS folder,
       count(*) AS event_count,
       CAST(sum(CASE WHEN regexp_full_match(object_size, '[0-9]{1,15}')
                     THEN try_cast(object_size AS BIGINT) ELSE 0 END) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT event_id, object_name, object_size, time_created FROM arrival_events)
GROUP BY ALL
