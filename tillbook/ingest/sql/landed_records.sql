-- Each landed record once, with its fields and status. A type that is a number is a text length.
WITH layouts (table_name, key_column, types) AS (
    VALUES
        ('fact_sales', 'sales_id', [
            '30', '30', 'bigint', '20', '20', '20', '50', 'int', 'price', 'fraction', 'price',
            'amount', 'amount', 'price', 'amount']),
        ('fact_purchase_order', 'po_line_id',
            ['30', '30', '20', '20', '20', 'date', 'date', 'int', 'price', '50']),
        ('dim_store', 'store_id',
            ['20', '100', '50', '50', '100', '50', 'int', 'date', '30', 'boolean'])
),
split AS (
    SELECT
        *,
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^",\r\n]*),', 1) AS pieces,
        [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields
    FROM (SELECT DISTINCT * FROM landing_csv) LEFT JOIN layouts USING (table_name)
),
cells AS (SELECT record_id, unnest(fields) AS text, unnest(types) AS kind FROM split),
numbers AS (
    SELECT
        *,
        regexp_full_match(text, '-?[0-9]+') AS is_integer,
        regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number,
        length(ltrim(split_part(text, '.', 1), '-0')) AS digits,
        length(rtrim(split_part(text, '.', 2), '0')) AS decimals
    FROM cells
    WHERE text IS NOT NULL
),
invalid AS (
    SELECT record_id FROM numbers
    WHERE NOT CASE kind
        WHEN 'int' THEN is_integer AND try_cast(text AS INT) IS NOT NULL
        WHEN 'bigint' THEN is_integer AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'price' THEN is_number AND digits <= 8 AND decimals <= 2
        WHEN 'amount' THEN is_number AND digits <= 10 AND decimals <= 2
        WHEN 'fraction' THEN is_number AND digits <= 2 AND decimals <= 4
        WHEN 'date' THEN
            length(text) = 10 AND try_cast(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text
        WHEN 'boolean' THEN lower(text) IN ('true', 'false')
        ELSE length(text) <= try_cast(kind AS INT)
    END
)
SELECT
    record_id, table_name, received_at, fields,
    CASE
        WHEN types IS NULL THEN 'unknown_table'
        WHEN coalesce(replace(line, ' ', ''), '') = '' THEN 'blank'
        WHEN array_to_string(pieces, ',') <> line OR len(fields) <> len(types) THEN 'bad_shape'
        WHEN fields[1] = key_column THEN 'header'
        WHEN fields[1] IS NULL THEN 'missing_key'
        WHEN record_id IN (SELECT record_id FROM invalid) THEN 'bad_value'
        ELSE 'accepted'
    END AS status
FROM split
