SELECT reading_id, make_timestamptz(sampled_ms * 1000) AS sampled_at FROM sensor_readings
