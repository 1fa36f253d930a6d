FROM exported_records
