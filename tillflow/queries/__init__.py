"""Named queries: each takes a session and a folder of input tables, and returns a DataFrame.

A query that stands for a job runs that job into a fresh scratch folder and returns what the job
stored. Beside each query lies a DuckDB statement of the same result, where SQL can state it.
"""
