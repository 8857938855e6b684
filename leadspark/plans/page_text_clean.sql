-- Plain text of archived pages: tags removed, white space collapsed, trimmed.
SELECT task_id, t AS text, CAST(length(t) AS INTEGER) AS text_length
FROM (SELECT task_id, trim(regexp_replace(regexp_replace(raw_html, '<[^>]+>', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS t
      FROM scrape_tasks WHERE raw_html IS NOT NULL)
