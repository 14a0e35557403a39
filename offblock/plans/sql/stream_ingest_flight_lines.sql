SELECT * FROM {{ingest_flight_files}}
