WITH x AS (
  SELECT model_name, fields,
         list_transform(
           list_filter(fields, lambda f: f.kind IS NULL OR f.kind NOT IN ('embedded', 'ignored')),
           lambda f: coalesce((list_filter(fields, lambda g: g.source = f.parent AND g.kind = 'embedded'))[1].prefix, '')
                     || f.column) AS names
  FROM table_models),
e AS (
  SELECT model_name, CASE
    WHEN len(list_filter(fields, lambda f: f.kind IS NULL)) > 0 THEN 'untagged_field'
    WHEN len(list_filter(fields, lambda f: f.kind = 'embedded' AND (f.prefix IS NULL OR f.prefix = ''))) > 0
      THEN 'embedded_without_prefix'
    WHEN len(list_filter(fields, lambda f: f.kind NOT IN ('boolean', 'byte', 'short', 'int', 'long', 'float',
        'double', 'char', 'symbol', 'string', 'uuid', 'date', 'timestamp', 'binary', 'json', 'embedded',
        'ignored'))) > 0 THEN 'unsupported_kind'
    WHEN len(list_filter(fields, lambda f: f.designated AND f.kind <> 'timestamp')) > 0 THEN 'designated_not_timestamp'
    WHEN len(list_filter(fields, lambda f: f.indexed AND f.kind <> 'symbol')) > 0 THEN 'index_not_symbol'
    WHEN len(list_filter(fields, lambda f: f.designated)) > 1 THEN 'two_designated'
    WHEN len(list_distinct(names)) <> len(names) THEN 'duplicate_column'
    WHEN len(list_filter(fields, lambda f: f.designated)) = 0 AND list_contains(names, 'timestamp')
      THEN 'implicit_timestamp_clash'
  END AS error
  FROM x)
SELECT model_name, error IS NULL AS valid, error FROM e
