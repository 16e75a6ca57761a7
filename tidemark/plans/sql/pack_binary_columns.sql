SELECT reading_id, to_base64(payload) AS payload_b64 FROM sensor_readings
