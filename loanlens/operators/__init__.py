"""Table-level operators: sentinels, imputation, de-duplication, windows,
profiling and data-quality rules. Each is a ``DataFrame -> DataFrame`` function."""
