SELECT server_id, 'snapshots' AS topic, tick, false AS has_key, CAST(strlen(payload) AS INT) AS n_bytes
FROM listed_snapshots
