WITH known AS (
    SELECT request_id, target_id, anchor_ts, feature_index, w.avg_speed AS seen, f.avg_speed AS final
    FROM requests JOIN feature_values f USING (target_id, anchor_ts)
    LEFT JOIN typed_writes w
        ON w.monitor_id = f.monitor_id AND w.bucket_ts = anchor_ts - to_minutes(lag) AND written_at <= submitted_at
    QUALIFY row_number() OVER (PARTITION BY request_id, feature_index ORDER BY write_id DESC) = 1
)
SELECT request_id, target_id, anchor_ts, list(coalesce(seen, -59) ORDER BY feature_index) AS features,
       count_if(seen IS NULL)::INTEGER AS n_missing, count_if(seen IS DISTINCT FROM final)::INTEGER AS n_changed
FROM known GROUP BY ALL
