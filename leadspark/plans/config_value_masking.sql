-- Secret-looking top-level string values of custom fields, masked to their last four characters.
WITH o AS (SELECT contact_id, CASE WHEN json_valid(custom_fields) AND json_type(CASE WHEN json_valid(custom_fields) THEN custom_fields END) = 'OBJECT' THEN custom_fields END AS pj FROM contacts),
k AS (SELECT contact_id, pj, unnest(json_keys(pj)) AS key FROM o WHERE pj IS NOT NULL)
SELECT contact_id, key,
       CASE WHEN length(v) > 4 THEN '****' || right(v, 4) ELSE v END AS masked_value
FROM (SELECT contact_id, key, pj->>('$."' || key || '"') AS v, json_type(pj, '$."' || key || '"') AS t FROM k)
WHERE t = 'VARCHAR' AND (contains(lower(key), 'key') OR contains(lower(key), 'secret') OR contains(lower(key), 'token') OR contains(lower(key), 'password'))
