-- Share of a workspace's attempt rows whose output object has each key.
WITH r AS (SELECT DISTINCT * FROM enrichment_records),
t AS (SELECT workspace_id, count(*) AS total FROM r GROUP BY 1),
k AS (SELECT workspace_id, unnest(list_distinct(json_keys(pj))) AS field
      FROM (SELECT workspace_id, CASE WHEN json_valid(output_data) THEN output_data END AS pj FROM r)
      WHERE json_type(pj) = 'OBJECT')
SELECT k.workspace_id, k.field, count(*) AS present_count, any_value(t.total) AS total,
       CAST(round(100.0 * count(*) / any_value(t.total)) AS INTEGER) AS completeness_pct
FROM k JOIN t USING (workspace_id) GROUP BY k.workspace_id, k.field
