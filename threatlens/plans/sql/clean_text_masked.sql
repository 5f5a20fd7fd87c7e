SELECT delivery_id,
       regexp_replace(cleaned_text, 'https?://[^ <>"{}|\\^`\[\]]+', '[URL]', 'g') AS masked_text,
       trim(regexp_replace(masked_text, '[^\pL\pN_ .:/-]', '', 'g')) AS stripped_text,
       len(regexp_extract_all(stripped_text, '[^ ]+'))::INT AS token_count
FROM (SELECT delivery_id, cleaned_text FROM ${preprocess_reports})
