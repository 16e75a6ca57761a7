SELECT reading_id,
       epoch_us(ts) AS ts_us,
       CASE WHEN epoch_us(ts) BETWEEN -9223372036854775 AND 9223372036854775
            THEN epoch_us(ts) * 1000 END AS ts_ns,
       CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) AS received_ms
FROM sensor_readings
