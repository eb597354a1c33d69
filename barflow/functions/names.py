"""Quoting for caller-supplied column names."""


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
