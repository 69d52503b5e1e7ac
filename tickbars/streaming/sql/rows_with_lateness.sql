SELECT *,
    coalesce(epoch_us(_ingested_at) > epoch_us(make_timestamp(epoch_us("timestamp"))::DATE + INTERVAL 96 HOURS), false) AS is_late
FROM raw_ticks
