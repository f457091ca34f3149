SELECT *, regexp_full_match(line_text, '[ \t]*') AS is_blank,
       CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS record
FROM order_feed
