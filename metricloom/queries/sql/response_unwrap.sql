SELECT response_id, server_id, place, entry ->> '$' AS metric FROM listed WHERE kind = 'catalog'
