-- Storage events with their derived names, and whether they announce a delivery.
SELECT *, '/' || regexp_replace(object_name, '^/', '') AS rooted_name,
       substr(rooted_name, 2) AS object_path,
       replace(replace(rooted_name, '/input/', ''), '.zip', '') AS stem,
       coalesce(starts_with(lower(rooted_name), '/input/')
                AND contains(lower(rooted_name), '.zip')
                AND regexp_matches(lower(rooted_name),
                                   'janeiro|fevereiro|marco|abril|maio|junho|'
                                   || 'julho|agosto|setembro|outubro|novembro|dezembro'),
                false) AS accepted
FROM arrival_events
