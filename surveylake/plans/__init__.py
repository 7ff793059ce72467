"""End-to-end jobs.  Each job function takes a session and the folder of input
Parquet tables, runs its steps (writing tables under a fresh run folder of the
session's workspace) and returns the result as a lazy DataFrame."""
