SELECT message_id, first_message_id, delay_us FROM (
  SELECT message_id,
         first_value(message_id) OVER w AS first_message_id,
         epoch_us(received_at) - epoch_us(first_value(received_at) OVER w) AS delay_us
  FROM line_messages
  WINDOW w AS (PARTITION BY sender, body ORDER BY received_at, message_id))
WHERE message_id <> first_message_id
