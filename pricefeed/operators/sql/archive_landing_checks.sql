-- Per archive name: landings, first and last landing, unsafe or unexpected member names.
SELECT archive, count(*) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       bool_or(starts_with(member, '/') OR list_contains(string_split(member, '/'), '..')) AS unsafe_member,
       bool_and(member = regexp_replace(archive, '\.zip$', '.xml')) AS expected_member
FROM archives GROUP BY archive
