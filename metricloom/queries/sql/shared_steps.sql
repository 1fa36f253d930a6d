-- Steps that several statements share. Times are UTC timestamps without a zone.
WITH RECURSIVE
raw_samples AS (
    SELECT series_id, server_id, make_timestamp(epoch_us(ts)) AS ts, value_text,
           make_timestamp(epoch_us(received_at)) AS received_at, count(*) AS n_copies,
           CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(value_text AS DOUBLE))
                THEN TRY_CAST(value_text AS DOUBLE) END AS num
    FROM metric_samples GROUP BY series_id, server_id, ts, value_text, received_at),
samples AS (
    SELECT s.* EXCLUDE (server_id), i.server_id, i.metric, i.job, i.instance
    FROM raw_samples s JOIN metric_series i USING (series_id)),
last_day AS (
    FROM samples WHERE ts BETWEEN TIMESTAMP '2025-03-02' AND TIMESTAMP '2025-03-03'),
last_day_firsts AS (
    FROM last_day QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, metric)),
exported AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY server_id ORDER BY metric) AS INT) AS column_no
    FROM last_day_firsts WHERE job = 'app' AND metric NOT IN ('time', 'timestamp')),
layouts AS (
    SELECT server_id, CAST(len(metrics) AS INT) AS n_columns, metrics,
           sha256(array_to_string([strlen(name) || ':' || name FOR name IN metrics], ''))[:32] AS layout_id
    FROM (SELECT server_id, list(DISTINCT metric ORDER BY metric) AS metrics FROM exported GROUP BY server_id)),
daily_columns AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY server_id, day ORDER BY metric) AS INT) AS column_no
    FROM (SELECT DISTINCT server_id, CAST(ts AS DATE) AS day, metric, series_id, job FROM samples
          QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, day, metric))
    WHERE job = 'app' AND metric NOT IN ('time', 'timestamp')),
exported_cells AS (
    SELECT server_id, ts, metric, column_no,
           CASE WHEN bool_and(value_text IS NOT NULL) OVER (PARTITION BY server_id, ts ORDER BY column_no DESC)
                THEN value_text END AS cell
    FROM (SELECT server_id, ts FROM exported QUALIFY column_no = max(column_no) OVER (PARTITION BY server_id))
    JOIN (SELECT DISTINCT server_id, metric, column_no FROM exported) USING (server_id)
    LEFT JOIN exported USING (server_id, ts, metric, column_no)),
exported_records AS (
    SELECT layout_id, server_id, ts, n_columns,
           '{' || string_agg(to_json(metric) || ':' || coalesce(to_json(cell), 'null'), ',' ORDER BY column_no) || '}'
               AS cells
    FROM exported_cells JOIN layouts USING (server_id) GROUP BY layout_id, server_id, ts, n_columns),
timely_samples AS (
    FROM raw_samples WHERE received_at IS NULL OR received_at <= ts + INTERVAL 10 MINUTE),
closed_ticks AS (
    SELECT series_id, tick, max(ts) AS sample_ts, arg_max(value_text, ts) AS value_text
    FROM (SELECT *, unnest(range(time_bucket(INTERVAL 10 SECOND, ts), ts + INTERVAL 5 MINUTE, INTERVAL 10 SECOND)) AS tick
          FROM timely_samples WHERE ts <= coalesce(received_at, ts) + INTERVAL 1 MINUTE)
    WHERE ts <= tick GROUP BY series_id, tick),
target_values AS (
    FROM samples WHERE instance IS NOT NULL AND num IS NOT NULL
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, instance, metric, ts)),
counter_steps AS (
    SELECT *, CASE WHEN num < old THEN num ELSE num - old END AS increase, epoch_ms(ts) - epoch_ms(old_ts) AS step_ms
    FROM (SELECT *, lag(num) OVER w AS old, lag(ts) OVER w AS old_ts
          FROM samples WHERE num IS NOT NULL AND ends_with(metric, '_total')
          WINDOW w AS (PARTITION BY series_id ORDER BY ts))
    WHERE ts - old_ts <= INTERVAL 5 MINUTE),
first_target_series AS (
    FROM samples WHERE instance IS NOT NULL
    QUALIFY series_id = min(series_id) OVER (PARTITION BY server_id, instance, metric)),
centred AS (
    SELECT server_id, instance, metric, ts, num - min(num) OVER (PARTITION BY series_id) AS num
    FROM first_target_series WHERE num IS NOT NULL),
correlations AS (
    SELECT server_id, instance, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_common,
           corr(a.num, b.num) AS correlation
    FROM centred a JOIN centred b USING (server_id, instance, ts) WHERE a.metric < b.metric
    GROUP BY ALL HAVING count(*) >= 30 AND min(a.num) < max(a.num) AND min(b.num) < max(b.num)),
learned_fields AS (
    SELECT metric AS field_name,
           CASE WHEN bool_and(regexp_full_match(value_text, '-?[0-9]+') AND TRY_CAST(value_text AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]Inf'))
                    THEN 'double'
                ELSE 'string' END AS field_type,
           count(*) AS n_samples, count(DISTINCT server_id) AS n_servers,
           bool_and(regexp_full_match(value_text, '-?[0-9]+') AND TRY_CAST(value_text AS INT) IS NOT NULL) AS fits_int
    FROM samples WHERE job = 'app' AND metric NOT IN ('time', 'timestamp') GROUP BY metric
    QUALIFY metric = max(metric) OVER (
        PARTITION BY translate(metric, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))),

responses AS (
    SELECT *, CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END AS entries
    FROM (SELECT *, CASE WHEN json_valid(body) AND kind = 'catalog' THEN json_extract(body, '$.data')
                         WHEN json_valid(body) THEN json_extract(body, '$.data.result') END AS list
          FROM (SELECT 'catalog' AS kind, response_id, server_id, http_status, body,
                       make_timestamp(epoch_us(fetched_at)) AS fetched_at FROM catalog_responses
                UNION ALL BY NAME
                SELECT 'range' AS kind, response_id, server_id, http_status, body, metric FROM range_responses
                UNION ALL BY NAME
                SELECT 'instant' AS kind, response_id, server_id, http_status, body, metric,
                       make_timestamp(epoch_us(tick)) AS tick FROM instant_responses))),
readable AS (
    SELECT * EXCLUDE (body, list),
           response_id = max(response_id) OVER (PARTITION BY kind, server_id, metric, tick) AS is_used
    FROM responses WHERE entries IS NOT NULL),
listed AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS place
    FROM readable),
catalog AS (
    SELECT server_id, entry ->> '$' AS metric, place + 1 AS catalog_pos FROM listed WHERE kind = 'catalog' AND is_used),
fetched AS (
    SELECT * EXCLUDE (pair),
           epoch_ms(CAST(TRY_CAST(pair ->> '$[0]' AS DECIMAL(18, 3)) * 1000 AS BIGINT)) AS ts,
           pair ->> '$[1]' AS value_text,
           CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(value_text AS DOUBLE))
                THEN TRY_CAST(value_text AS DOUBLE) END AS num
    FROM (SELECT kind, response_id, server_id, metric, tick, is_used, place AS series_pos,
                 entry -> '$.metric' AS labels,
                 entry ->> '$.metric.job' AS job, entry ->> '$.metric.instance' AS instance,
                 unnest(CASE WHEN kind = 'range' THEN json_extract(entry, '$.values[*]')
                     ELSE [entry -> '$.value'] END) AS pair
          FROM listed WHERE kind <> 'catalog')),
accepted AS (
    FROM fetched WHERE is_used AND series_pos = 0 AND job = 'app' AND metric NOT IN ('time', 'timestamp')),
polled AS (
    FROM accepted WHERE kind = 'instant'),
polled_snapshots AS (
    SELECT server_id, tick, arg_min(ts, metric) AS snapshot_ts, CAST(count(*) AS INT) AS n_metrics,
           string_agg(metric || '=' || value_text, ',' ORDER BY metric) AS pairs,
           '{"timestamp":' || printf('%.3f', epoch(arg_min(ts, metric))) || ','
               || string_agg(to_json(metric) || ':' || to_json(value_text), ',' ORDER BY metric) || '}' AS payload
    FROM polled GROUP BY server_id, tick),
listed_snapshots AS (
    SELECT server_id, tick,
           '{"timestamp":' || printf('%.3f', epoch(arg_min(ts, catalog_pos))) || ','
               || string_agg(to_json(metric) || ':' || to_json(value_text), ',' ORDER BY catalog_pos) || '}' AS payload
    FROM polled JOIN catalog USING (server_id, metric) GROUP BY server_id, tick),

messages AS (
    SELECT *, CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN epoch_ms(CAST(TRY_CAST(object ->> '$.timestamp' AS DECIMAL(18, 3)) * 1000 AS BIGINT))
              END AS snapshot_ts,
           CAST(len(json_keys(object)) AS INT) AS n_keys,
           CASE WHEN snapshot_ts IS NOT NULL THEN NULL
                WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN NOT json_valid(text) THEN 'not_json'
                WHEN object IS NULL THEN 'not_object'
                WHEN n_keys = 0 THEN 'empty'
                ELSE 'no_timestamp' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
          FROM (SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts), TRY(decode(payload)) AS text
                FROM snapshot_messages WHERE topic = 'snapshots'))),
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY partition_no, msg_offset) = 1 AS is_first
    FROM messages WHERE snapshot_ts IS NOT NULL),
message_values AS (
    SELECT *, CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(value_text AS DOUBLE))
                THEN TRY_CAST(value_text AS DOUBLE) END AS num,
           CASE WHEN regexp_full_match(value_text, '-?[0-9]+') THEN TRY_CAST(value_text AS BIGINT) END AS whole
    FROM (SELECT server_id, partition_no, msg_offset, broker_ts, snapshot_ts,
                 unnest(json_keys(object)) AS metric, unnest(json_extract_string(object, '$.*')) AS value_text
          FROM messages WHERE object IS NOT NULL)),
value_widths AS (
    SELECT *, CASE WHEN whole IS NOT NULL OR value_text IS NULL THEN 1
                   WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]Inf') THEN 2
                   ELSE 3 END AS width
    FROM message_values WHERE metric <> 'timestamp'),
message_members AS (
    SELECT * EXCLUDE (member), member ->> '$' AS member_text,
           CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(member) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(member)) END AS json_type
    FROM (SELECT server_id, partition_no, msg_offset, broker_ts,
                 unnest(json_keys(object)) AS key, unnest(json_extract(object, '$.*')) AS member
          FROM messages WHERE object IS NOT NULL)),
snapshot_values AS (
    SELECT v.*, s.is_first
    FROM message_values v JOIN snapshots s USING (server_id, partition_no, msg_offset) WHERE metric <> 'timestamp'),
first_numbers AS (
    FROM snapshot_values WHERE is_first AND num IS NOT NULL),

export_cells AS (
    SELECT * FROM (
        SELECT export_id, file_name, line_no, server_id, run_at,
               epoch_ms(CAST(TRY_CAST(fields[1] AS DECIMAL(18, 3)) * 1000 AS BIGINT)) AS ts,
               CAST(generate_subscripts(column_names, 1) AS INT) AS column_no, unnest(column_names) AS metric,
               unnest(fields[2:]) AS value_text
        FROM (SELECT DISTINCT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields FROM export_lines)
        JOIN export_runs USING (export_id)
        WHERE len(fields) = len(column_names) + 1
          AND regexp_full_match(fields[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    WHERE value_text NOT IN ('', '""'))
