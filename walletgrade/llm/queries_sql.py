"""DuckDB reference SQL for the ``queries`` that SQL can express. Tests compare the two results."""

# Compare every run of up to three lines by its text, without hashing or winnowing.
DEDUPLICATED_LINES = """
WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, trim(line, ' ' || chr(9) || chr(13)) AS content, number,
        row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE content <> ''),
runs AS (
    SELECT doc_id, place, size, contents[:size] AS run, number AS first_line,
        numbers[size] AS last_line
    FROM (
        SELECT *, list(content) OVER ahead AS contents, list(number) OVER ahead AS numbers
        FROM filled
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ), unnest(range(1, len(contents) + 1)) AS sizes(size)),
boilerplate AS (
    SELECT content, count(DISTINCT doc_id) AS docs FROM filled GROUP BY content
    HAVING docs >= 10
        AND (length(content) >= 20 OR 100 * docs >= (SELECT count(*) FROM documents))),
repeats AS MATERIALIZED (
    SELECT * FROM runs WHERE size = 3 OR length(array_to_string(run, '')) >= 100
        OR size = 1 AND run[1] IN (SELECT content FROM boilerplate)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
covered AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS stretch
    FROM filled SEMI JOIN repeats
        ON filled.doc_id = repeats.doc_id AND number BETWEEN first_line AND last_line),
stretches AS MATERIALIZED (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line
    FROM covered GROUP BY doc_id, stretch),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS remaining
    FROM lines ANTI JOIN stretches
        ON lines.doc_id = stretches.doc_id AND number BETWEEN first_line AND last_line
    GROUP BY doc_id)
SELECT doc_id, if(text IS NULL, NULL, coalesce(remaining, '')) AS text,
    count(first_line) AS removed_runs,
    coalesce(sum(last_line - first_line + 1), 0)::BIGINT AS removed_lines
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN stretches USING (doc_id)
GROUP BY ALL"""
