-- Contact text with the five HTML special characters escaped.
SELECT contact_id,
  replace(replace(replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS name,
  replace(replace(replace(replace(replace(company, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS company,
  replace(replace(replace(replace(replace(job_title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS job_title,
  replace(replace(replace(replace(replace(location, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS location
FROM contacts
