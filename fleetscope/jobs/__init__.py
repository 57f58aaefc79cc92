"""Ready-to-run jobs: each takes ``(spark, root)``, reads the fleet tables under
``root`` and returns the result DataFrame. Default parameters are module
constants; the SQL constants beside them state the same results for DuckDB and
serve as cross-checks in the test suite.
"""
