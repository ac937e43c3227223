"""Jobs and reports for each domain, composed from the operators.

In each domain package, ``jobs`` contains the jobs that write to an output directory, ``queries``
contains predefined reports that take a session and a data directory, and ``queries_sql`` contains
their DuckDB SQL reference implementations for the tests. The other modules transform DataFrames.
"""
