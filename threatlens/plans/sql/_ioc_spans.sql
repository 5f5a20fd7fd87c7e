-- Every indicator match in the enclosing query's `texts` (id, text).
-- DuckDB's \b knows only ASCII, so other letters are shown to the patterns as underscores.
-- The domain pattern has + where the library has {1,126}, a repetition too large for DuckDB.
WITH patterns(ioc_type, pattern) AS (VALUES
    ('ipv4', '\b((25[0-5]|2[0-4]\d|[01]?\d\d?)\.){3}(25[0-5]|2[0-4]\d|[01]?\d\d?)\b'),
    ('ipv4_port', '\b((25[0-5]|2[0-4]\d|[01]?\d\d?)\.){3}(25[0-5]|2[0-4]\d|[01]?\d\d?):\d{1,5}\b'),
    ('domain', '\b([a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?\.)+(com|net|org|gov|mil|edu|xyz|info|cc|top|io|ru|cn)\b'),
    ('url', 'https?://[^\t-\r\x1c-\x1f\x85\p{Z}<>"{}|\\^`\[\]]+'),
    ('sha256', '\b[a-fA-F0-9]{64}\b'),
    ('sha1', '\b[a-fA-F0-9]{40}\b'),
    ('md5', '\b[a-fA-F0-9]{32}\b'),
    ('cve', 'CVE-\d{4}-\d{4,7}'),
    ('email', '\b[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\b'),
    ('mitre_technique', '\bT\d{4}(\.\d{3})?\b')
), cut AS (
    SELECT id, ioc_type,
           if(ioc_type IN ('url', 'email'), text, regexp_replace(text, '[^\PL\x00-\x7f]|[^\PN0-9]', '_', 'g')) AS shown,
           string_split(regexp_replace(shown, pattern, chr(1) || '\0' || chr(1), 'g'), chr(1)) AS pieces
    FROM texts, patterns
), pieces AS (
    SELECT id, ioc_type, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS i FROM cut
)
SELECT id, ioc_type, piece AS value,
       (sum(length(piece)) OVER (PARTITION BY id, ioc_type ORDER BY i))::INT AS end_pos,
       (end_pos - length(piece))::INT AS start_pos
FROM pieces
QUALIFY i % 2 = 0
