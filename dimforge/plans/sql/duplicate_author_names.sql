WITH n AS (
  SELECT DISTINCT author_id, lower(regexp_replace(regexp_replace(author_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_norm
  FROM author WHERE author_name IS NOT NULL
)
SELECT name_norm, count(*)::BIGINT AS author_count, list_sort(list(author_id)) AS author_ids
FROM n WHERE name_norm <> '' GROUP BY 1 HAVING count(*) >= 2
