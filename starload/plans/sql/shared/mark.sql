SELECT coalesce(max(last_load), 'DT00000') FROM stored_mark
