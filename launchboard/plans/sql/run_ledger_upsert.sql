SELECT * FROM newest_runs
