-- Numeric or text kind of each listing column.
SELECT column_name,
       CASE WHEN column_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','FLOAT','DOUBLE')
                 OR column_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS kind
FROM (DESCRIBE listings) WHERE column_name <> 'row_no'
