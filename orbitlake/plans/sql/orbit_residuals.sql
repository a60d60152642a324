WITH modelled AS (
    SELECT m.*, radians(coalesce(f.inclination_deg, 53)) AS tilt,
           coalesce(f.altitude_km, 550) AS height,
           longitude_deg - degrees(atan2(cos(tilt) * sin(phase_rad), cos(phase_rad))) AS turned
    FROM merged_messages m LEFT JOIN satellite_fleet f USING (satellite_id)
), checks AS (
    SELECT satellite_id, timestamp_utc, 'latitude_deg' AS quantity, latitude_deg AS reported,
           latitude_deg - degrees(asin(sin(tilt) * sin(phase_rad))) AS residual
    FROM modelled
    UNION ALL
    SELECT satellite_id, timestamp_utc, 'longitude_deg', longitude_deg,
           ((turned + 180) % 360 + 360) % 360 - 180
    FROM modelled
    UNION ALL
    SELECT satellite_id, timestamp_utc, 'velocity_km_s', velocity_km_s,
           velocity_km_s - sqrt(398600 / (6371 + height))
    FROM modelled
)
SELECT * FROM checks WHERE abs(residual) > 0.001
