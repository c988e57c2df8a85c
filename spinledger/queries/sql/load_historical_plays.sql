SELECT * EXCLUDE (file_path, record_index) FROM ${stream_ingest_exports}
