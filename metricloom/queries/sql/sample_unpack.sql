SELECT response_id, series_pos, ts, value_text FROM fetched WHERE kind = 'instant'
