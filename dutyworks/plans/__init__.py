"""Jobs: each takes a session and the folder of stored tables and returns
its result as a DataFrame.  Reference SQL beside a job states the same
result in plain SQL over the same tables, for testing."""
