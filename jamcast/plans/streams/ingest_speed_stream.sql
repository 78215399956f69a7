SELECT hash_key, hash_field, hash_value FROM arrival_entries
