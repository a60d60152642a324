WITH checks AS (
    SELECT topic, frame_partition, frame_offset, unnest(['solar_w', 'consumption_w']) AS reading,
           satellite_id, timestamp_utc, state,
           unnest([m.solar_w, m.consumption_w]) AS observed,
           unnest([p.solar_w, p.consumption_w]) AS expected,
           unnest([p.solar_spread_w, 0]) AS spread
    FROM accepted_frames m JOIN state_profiles p USING (state)
)
SELECT * EXCLUDE (spread)
FROM checks
WHERE isfinite(observed) AND abs(observed - expected) > spread + 0.05
