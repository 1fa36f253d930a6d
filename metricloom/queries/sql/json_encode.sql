SELECT server_id, tick, payload FROM listed_snapshots
