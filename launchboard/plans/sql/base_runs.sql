SELECT * FROM ingestion_runs
