SELECT record_id, table_name, status, if(status = 'accepted', fields[1], NULL) AS record_key
FROM landed_records
