-- Scheme and literal-private-address check of every scrape target URL.
WITH u AS (
  SELECT task_id, target_url AS u,
         CASE WHEN contains(target_url, '://') THEN lower(split_part(target_url, '://', 1)) ELSE '' END AS scheme,
         CASE WHEN contains(target_url, '://') THEN regexp_extract(target_url, '://([^/?#]*)', 1)
              WHEN starts_with(target_url, '//') THEN regexp_extract(target_url, '^//([^/?#]*)', 1) ELSE '' END AS loc
  FROM scrape_tasks),
h AS (
  SELECT task_id, scheme,
         lower(CASE WHEN starts_with(nu, '[') THEN regexp_extract(nu, '^\[([^\]]*)\]', 1) ELSE split_part(nu, ':', 1) END) AS host
  FROM (SELECT *, CASE WHEN contains(loc, '@') THEN regexp_extract(loc, '([^@]*)$', 1) ELSE loc END AS nu FROM u)),
n AS (
  SELECT *, CASE WHEN regexp_full_match(host, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                 THEN ((CAST(split_part(host, '.', 1) AS BIGINT) * 256 + CAST(split_part(host, '.', 2) AS BIGINT)) * 256
                       + CAST(split_part(host, '.', 3) AS BIGINT)) * 256 + CAST(split_part(host, '.', 4) AS BIGINT) END AS ip
  FROM h)
SELECT task_id, scheme, host, scheme IN ('http', 'https') AS scheme_ok,
       coalesce(ip BETWEEN 167772160 AND 184549375 OR ip BETWEEN 2886729728 AND 2887778303 OR ip BETWEEN 3232235520 AND 3232301055
                OR ip BETWEEN 2130706432 AND 2147483647 OR ip BETWEEN 2851995648 AND 2852061183 OR ip BETWEEN 0 AND 16777215, false) AS private_ip,
       scheme IN ('http', 'https') AND host <> '' AND NOT coalesce(ip BETWEEN 167772160 AND 184549375 OR ip BETWEEN 2886729728 AND 2887778303
                OR ip BETWEEN 3232235520 AND 3232301055 OR ip BETWEEN 2130706432 AND 2147483647 OR ip BETWEEN 2851995648 AND 2852061183
                OR ip BETWEEN 0 AND 16777215, false) AS safe
FROM n
