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
SELECT fields[1] AS symbol, fields[2] AS exchange, fields[3] AS bar_interval, datetime,
    try_cast(fields[5] AS DOUBLE) AS volume,
    try_cast(fields[6] AS DOUBLE) AS turnover,
    try_cast(fields[7] AS DOUBLE) AS open_interest,
    try_cast(fields[8] AS DOUBLE) AS open_price,
    try_cast(fields[9] AS DOUBLE) AS high_price,
    try_cast(fields[10] AS DOUBLE) AS low_price,
    try_cast(fields[11] AS DOUBLE) AS close_price
FROM lines
WHERE len(fields) = 11 AND NOT list_contains(fields[:3], '') AND datetime IS NOT NULL
    AND list_bool_and([
        regexp_full_match(field, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        FOR field IN fields[5:]
    ])
QUALIFY row_number() OVER (PARTITION BY fields[:3], datetime ORDER BY line_id DESC) = 1
