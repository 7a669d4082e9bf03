"""SQL expression builders, DataFrame helpers and executor-side array utilities."""
