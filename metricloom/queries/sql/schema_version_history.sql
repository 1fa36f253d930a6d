WITH loads AS (
    SELECT time_bucket(INTERVAL 12 HOUR, broker_ts) AS load_start, metric, max(width) AS width
    FROM value_widths GROUP BY ALL),
changes AS (
    SELECT *, max(width) OVER (
        PARTITION BY metric ORDER BY load_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_width
    FROM loads QUALIFY width > coalesce(old_width, 0))
SELECT CAST(dense_rank() OVER (ORDER BY load_start) AS INT) AS version, metric AS field_name,
       ['bigint', 'double', 'string'][old_width] AS previous_type, ['bigint', 'double', 'string'][width] AS field_type
FROM changes
