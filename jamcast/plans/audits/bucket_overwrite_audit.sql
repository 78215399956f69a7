SELECT hash_key, hash_field, count(*) AS n_writes, count(DISTINCT hash_value) AS n_values,
       first(hash_value ORDER BY write_id) AS initial_value, last(hash_value ORDER BY write_id) AS final_value,
       list_sum(list(if(avg_speed > 0, vehicle_count, 0) ORDER BY write_id)[:-2])::BIGINT AS overwritten_vehicles,
       first(avg_speed < 40 ORDER BY write_id) != last(avg_speed < 40 ORDER BY write_id) AS verdict_changed
FROM typed_writes GROUP BY ALL HAVING count(*) > 1
