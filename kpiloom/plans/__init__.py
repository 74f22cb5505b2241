"""The model graph, warehouse jobs that write tables, ready-to-run jobs, and the DuckDB
statements used to cross-check them."""
