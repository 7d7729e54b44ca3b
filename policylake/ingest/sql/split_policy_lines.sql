-- The non-blank staged policy lines, split into fields.
SELECT *,
    NOT regexp_full_match(',' || line_text, '(,[ \t]*("([^"]|"")*"([^",][^,]*)?|[^", \t][^,]*|))*')
        AS is_unclosed,
    [
        if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN [
            trim(padded, ' ' || chr(9))
            FOR padded IN regexp_extract_all(',' || line_text, ',([ \t]*"(?:[^"]|"")*"[^,]*|[^,]*)',
                1)
        ]
    ] AS fields
FROM policy_stage
WHERE trim(line_text, ' ') <> ''
