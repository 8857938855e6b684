-- Contact cells that start with =, +, - or @ after leading white space.
SELECT contact_id, col AS "column", workspace_id, value
FROM (UNPIVOT (SELECT contact_id, workspace_id, name, email, phone, company, job_title, location, domain FROM contacts)
      ON name, email, phone, company, job_title, location, domain INTO NAME col VALUE value)
WHERE regexp_matches(value, '^[ \t\n\x0B\f\r]*[=+\-@]')
