"""Domain jobs built from the operators: retail, checkout, hospital, film, quiz, assistant, graph.

Each module holds DataFrame-level functions (tables in, DataFrame out), a
``*_job(spark, root)`` entry point per report that reads the tables it needs
from a folder of Parquet tables, and, where a report's result can be stated in
plain SQL, that SQL as a constant used to cross-check it on DuckDB.
"""
