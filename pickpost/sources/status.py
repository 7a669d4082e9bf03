"""Validation helpers. Checks keep all rows and set ``status`` to ``ok`` or a rejection reason."""

from pyspark.sql import DataFrame

OK = "ok"
HEADER = "header"


def status_expr(**faults: str) -> str:
    """Build a SQL expression that returns the name of the first matching condition, or ``ok``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in faults.items()
    )
    return f"CASE {when_clauses} ELSE '{OK}' END"


def accepted_rows(validated: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the valid rows."""
    return validated.filter(f"status = '{OK}'").selectExpr(*columns)


def rejected_rows(validated: DataFrame, *raw_columns: str) -> DataFrame:
    """Select ``raw_columns`` and the rejection ``reason`` from the invalid rows, excluding headers."""
    return validated.filter(f"status NOT IN ('{OK}', '{HEADER}')").selectExpr(
        *raw_columns, "status AS reason"
    )
