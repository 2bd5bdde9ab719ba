"""The listing parsers as SQL functions, callable from ``spark.sql`` on any table.

They are SQL-bodied temporary functions: Spark inlines each body into the
calling query, so they are optimised and code-generated like built-ins and
never run Python.  Each body states the same rule as the column expression of
the same name in :mod:`marketlens.functions.parsers`; tests check that both
give the same value on every raw row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name, signature and body of each SQL function, in the order they are registered.
SQL_FUNCTIONS = {
    "parse_rating": (
        "s STRING",
        "DOUBLE",
        r"""CASE WHEN s RLIKE r'^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z'
                 THEN try_cast(s AS DOUBLE)
                 WHEN regexp_replace(s, r'^\s+|\s+\z', '') = 'NaN' THEN CAST('NaN' AS DOUBLE)
            END""",
    ),
    "parse_reviews": (
        "s STRING",
        "BIGINT",
        r"""CASE WHEN s RLIKE r'^\s*[+-]?[0-9]+\s*\z' THEN try_cast(s AS BIGINT) END""",
    ),
    "parse_size": (
        "s STRING",
        "DECIMAL(18,3)",
        r"""CASE WHEN regexp_extract(s, r'^((?:[0-9]+\.?[0-9]*|\.[0-9]+))[Mk]\z', 1) <> '' THEN
              try_cast(
                try_cast(regexp_extract(s, r'^((?:[0-9]+\.?[0-9]*|\.[0-9]+))[Mk]\z', 1) AS DECIMAL(32,12))
                * CAST(CASE WHEN endswith(s, 'M') THEN 1024 ELSE 1 END AS DECIMAL(4,0))
              AS DECIMAL(18,3))
            END""",
    ),
    "parse_installs": (
        "s STRING",
        "BIGINT",
        r"""CASE WHEN translate(s, ',+', '') RLIKE r'^-?[0-9]+\z'
                 THEN try_cast(translate(s, ',+', '') AS BIGINT) END""",
    ),
    "parse_price": (
        "s STRING",
        "DECIMAL(12,2)",
        r"""CASE WHEN replace(s, '$', '') RLIKE r'^(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z'
                 THEN try_cast(replace(s, '$', '') AS DECIMAL(12,2)) END""",
    ),
    "merge_content_rating": (
        "s STRING",
        "STRING",
        "CASE WHEN s = 'Everyone' THEN 'Everyone 10+' ELSE s END",
    ),
    "update_year": (
        "s STRING",
        "INT",
        r"""CASE WHEN split_part(s, ',', 2) RLIKE r'^\s*[+-]?[0-9]+\s*\z'
                 THEN try_cast(split_part(s, ',', 2) AS INT) END""",
    ),
    "free_flag": ("s STRING", "BOOLEAN", "s <> 'Paid'"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register the parsers as temporary SQL functions; returns their names."""
    for name, (args, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}"
        )
    return list(SQL_FUNCTIONS)
