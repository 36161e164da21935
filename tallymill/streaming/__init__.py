"""Structured Streaming jobs that incrementally update stored tables as log files arrive.

Each job can run continuously on an inbox directory, or replay a stored log through the same code.
The `stream_*` functions run a replay and return the final table. A `.sql` file of the same name
defines the expected result, regardless of how the log is split into batches.
"""
