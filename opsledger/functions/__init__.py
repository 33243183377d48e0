"""Column expressions shared by the jobs: money, UTC calendar, text and status rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""
