"""Runnable jobs: each takes a session and the folder of raw exports and
returns the job's result as a DataFrame (lazy unless the job must write)."""
