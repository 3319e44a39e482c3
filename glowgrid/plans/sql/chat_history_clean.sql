SELECT conv_id, list_sort(list({'turn': turn, 'role': role, 'text': text})) AS messages, count(*)::INT AS message_count
FROM conversations WHERE text IS NOT NULL AND NOT regexp_matches(text, '^\s*$')
GROUP BY conv_id
