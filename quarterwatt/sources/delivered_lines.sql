-- Every non-empty line of every file, the header being line 0, with each field as text, stamp and number.
WITH files AS (
    SELECT file_id, zone_id, dataset,
        list_filter(string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> '')
            AS lines
    FROM csv_files
), split AS (
    SELECT file_id, zone_id, dataset, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files
), fielded AS (
    SELECT * EXCLUDE (line), list_transform(
        regexp_extract_all(line || ',', '( *"(?:[^"]|"")*"[^,]*|[^,]*),', 1),
        lambda field: trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')
    ) AS texts
    FROM split
)
SELECT *,
    first_value(texts) OVER (PARTITION BY file_id ORDER BY line_no) AS header,
    list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(text AS TIMESTAMPTZ) END) AS stamps,
    list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END) AS numbers
FROM fielded
