"""Data quality: declarative rules, table-level gates, column profiling and run history reports."""
