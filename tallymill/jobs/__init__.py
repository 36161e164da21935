"""Batch jobs that write tables.

Each job takes a session, an input directory and an output directory, and returns its result read
back from storage. If no output directory is given, it creates one in the cluster's shared storage.
All jobs are safe to interrupt and rerun. A `.sql` file of the same name holds the reference query.
"""
