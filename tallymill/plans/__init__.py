"""Read-only reports. Each is a function of a session and an input folder.

Where SQL can state a report, a `.sql` file of the same name lies beside its code. It is the plain
definition in DuckDB's dialect, with no regard for scale, and the tests hold the report to it.
"""
