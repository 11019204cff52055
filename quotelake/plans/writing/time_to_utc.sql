WITH lines AS (
    SELECT line_id, string_split(raw_line, ',') AS fields,
        CASE WHEN regexp_full_match(
            fields[4],
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) AND fields[4] NOT LIKE '0000%' THEN try_cast(fields[4][:19] AS TIMESTAMP) END AS clock,
        fields[4][20:] AS suffix,
        CASE
            WHEN clock IS NULL OR suffix = 'Z' THEN clock
            WHEN suffix = '' THEN timezone('UTC', timezone('Asia/Shanghai', clock))
            ELSE clock - to_hours(suffix[:3]::INT) - to_minutes((suffix[1] || suffix[5:])::INT)
        END AS datetime
    FROM bar_lines
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'symbol,')
)
SELECT line_id, datetime FROM lines
