-- The fields of the enclosing query's "line", or null if its quoting is broken.
SELECT if(
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
    [
        nullif(replace(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '""', '"'), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ],
    NULL
) AS f
