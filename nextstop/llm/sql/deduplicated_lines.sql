WITH lines AS (
  SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
    list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
  FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
line_words AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
  SELECT DISTINCT later.place, true AS is_removed
  FROM line_words later JOIN line_words earlier ON later.word = earlier.word AND earlier.place < later.place
  WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
  GROUP BY later.place, earlier.place, later.size, earlier.size
  HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))),
rebuilt AS (
  SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') AS text,
    count(*) FILTER (len(words) > 0) AS n_lines, count(is_removed) AS n_removed
  FROM lines LEFT JOIN removed USING (place)
  GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
