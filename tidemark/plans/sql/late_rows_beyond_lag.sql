SELECT reading_id, device, ts, received_at,
       epoch_us(received_at) - epoch_us(ts) - 240000000 AS lateness_us
FROM sensor_readings
WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 240000000
