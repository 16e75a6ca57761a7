SELECT sender, CAST(received_at AS DATE) AS day, count(*) AS messages,
       sum(len(list_filter(regexp_extract_all(body, '((?:[^\\\n]|\\(?s:.)|\\\z)+)', 1),
                           lambda x: x <> chr(13)))) AS records,
       sum(octet_length(encode(body))) AS body_bytes
FROM line_messages
GROUP BY 1, 2
