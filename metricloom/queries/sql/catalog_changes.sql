WITH pairs AS (
    SELECT response_id, server_id, fetched_at, list_transform(entries, lambda name: name ->> '$') AS later,
           lag(response_id) OVER w AS previous_response_id,
           lag(list_transform(entries, lambda name: name ->> '$')) OVER w AS earlier
    FROM readable WHERE kind = 'catalog' WINDOW w AS (PARTITION BY server_id ORDER BY response_id))
SELECT response_id, metric, server_id, previous_response_id, fetched_at,
       CASE WHEN list_contains(later, metric) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(list_concat(later, earlier)) AS metric FROM pairs WHERE previous_response_id IS NOT NULL)
WHERE list_contains(later, metric) <> list_contains(earlier, metric)
