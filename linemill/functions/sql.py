"""SQL registration of the library's scalar functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL-bodied temporary functions: Catalyst inlines their bodies, so calls
# stay JVM-side and inside whole-stage code generation (no Python UDF).
SQL_FUNCTIONS = {
    "to_lower": "CREATE OR REPLACE TEMPORARY FUNCTION to_lower(s STRING) "
                "RETURNS STRING RETURN lower(s COLLATE UNICODE) COLLATE UTF8_BINARY",
}


def register_sql_function(spark: SparkSession, name: str, parameters: str, returns: str, body: str) -> None:
    """Register a scalar function of your own, written as a SQL expression.

    ``register_sql_function(spark, "initial", "s STRING", "STRING", "left(s, 1)")``
    makes ``initial(s)`` callable from SQL in this session.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {returns} RETURN {body}")


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the scalar functions so plain SQL can call them by name.

    ``to_lower(s)`` lower-cases by the Unicode default full mapping,
    independent of locale; null in, null out.  Returns the names
    registered.
    """
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)
