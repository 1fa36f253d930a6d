SELECT server_id, ts, value_text AS jvm_heap_used_bytes FROM exported WHERE metric = 'jvm_heap_used_bytes'
