WITH typed AS (
    SELECT *, TRY_CAST(geoip_latitude AS DOUBLE) AS north, TRY_CAST(geoip_longitude AS DOUBLE) AS east,
        if(regexp_full_match(geoip_latitude, '-?\d+(\.\d+)?') AND abs(north) <= 90, north, NULL) AS latitude,
        if(regexp_full_match(geoip_longitude, '-?\d+(\.\d+)?') AND abs(east) <= 180, east, NULL) AS longitude
    FROM ${shared/typed_requests}
)
SELECT record_id, instant AS requested_at, day, status_code, size AS bytes, ms AS server_ms, latitude, longitude,
    concat_ws(
    ',',
    if(size IS NULL AND bytes_sent NOT IN ('', '-'), 'bytes_sent', NULL),
    if(latitude IS NULL AND geoip_latitude NOT IN ('', '-'), 'geoip_latitude', NULL),
    if(longitude IS NULL AND geoip_longitude NOT IN ('', '-'), 'geoip_longitude', NULL),
    if(ms IS NULL AND request_time NOT IN ('', '-'), 'request_time', NULL),
    if(status_code IS NULL AND status NOT IN ('', '-'), 'status', NULL),
    if(instant IS NULL AND time_iso8601 NOT IN ('', '-'), 'time_iso8601', NULL)
) AS invalid_fields
FROM typed
