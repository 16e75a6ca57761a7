SELECT model_name,
       CASE WHEN table_name IS NOT NULL AND table_name <> '' THEN table_name
            ELSE lower(regexp_replace(regexp_replace(model_name, '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
                                      '([a-z0-9])([A-Z])', '\1_\2', 'g')) || 's' END AS table_name
FROM table_models
