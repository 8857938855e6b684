-- All contacts as RFC 4180 lines with a header line 0, by created_at then contact_id.
WITH v AS (
  SELECT contact_id, created_at,
         [contact_id, name, email, phone, company, job_title, location, domain, array_to_string(tags, ';')] AS vals
  FROM contacts),
l AS (
  SELECT row_number() OVER (ORDER BY created_at, contact_id) AS line_no, contact_id,
         array_to_string(list_transform(vals, lambda x: CASE WHEN x IS NULL THEN ''
              WHEN regexp_matches(x, '["\r\n,]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS line
  FROM v)
SELECT CAST(0 AS BIGINT) AS line_no, CAST(NULL AS VARCHAR) AS contact_id,
       'contact_id,name,email,phone,company,job_title,location,domain,tags' AS line
UNION ALL SELECT line_no, contact_id, line FROM l
