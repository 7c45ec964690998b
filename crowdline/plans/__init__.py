"""Whole jobs: each reads the stored tables under a root folder and returns
its result as a DataFrame.  The jobs compose the operators; the SQL constants
beside them state the same results for checking against another engine."""
