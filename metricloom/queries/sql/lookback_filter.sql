SELECT series_id, ts, value_text FROM raw_samples WHERE ts BETWEEN TIMESTAMP '2025-03-02' AND TIMESTAMP '2025-03-03'
