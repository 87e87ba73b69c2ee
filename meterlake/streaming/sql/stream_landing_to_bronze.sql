SELECT * FROM yellow_rows WHERE source_table <> 'raw_trips'
