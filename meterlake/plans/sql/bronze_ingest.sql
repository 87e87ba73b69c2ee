SELECT * EXCLUDE (source_table) FROM yellow_rows WHERE source_table <> 'raw_trips'
