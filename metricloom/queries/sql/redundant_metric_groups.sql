WITH RECURSIVE links AS (
    SELECT server_id, instance, unnest([metric_a, metric_b]) AS metric, unnest([metric_b, metric_a]) AS other
    FROM correlations WHERE abs(correlation) >= 0.99),
reached AS (
    SELECT DISTINCT server_id, instance, metric, metric AS member FROM first_target_series
    UNION
    SELECT r.server_id, r.instance, r.metric, l.other
    FROM reached r JOIN links l ON l.server_id = r.server_id AND l.instance = r.instance AND l.metric = r.member)
SELECT server_id, instance, metric, min(member) AS representative, CAST(count(*) AS INT) AS group_size FROM reached
GROUP BY ALL
