WITH texts AS (
  SELECT true AS is_doc, doc_id, NULL AS item_id, text FROM documents
  UNION ALL
  SELECT false, NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark),
worded AS (
  SELECT *, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
item_windows AS (
  SELECT item_id, least(len(words), 10) AS width,
    unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
  FROM worded WHERE NOT is_doc AND len(words) > 0),
doc_words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE is_doc),
doc_windows AS (
  SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
  FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM doc_words),
    (SELECT DISTINCT width FROM item_windows)),
hits AS (
  SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM doc_windows JOIN item_windows USING (width, phrase))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE is_doc
