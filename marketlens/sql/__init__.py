"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each ``<name>.sql`` states one query's result in DuckDB SQL over the raw
tables registered as views (``app_listings``, ``junk_values``, ...).  Report
statements read the relations ``apps`` (default cleaning) or ``strict_apps``
(strict cleaning); :func:`statement` prefixes those definitions, so every
returned statement is complete.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all statements shipped with the library."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = _text(name).strip().rstrip(";")
    ctes = []
    if re.search(r"\bstrict_apps\b", body):
        ctes.append(f"strict_apps AS ({_text('clean_listings_strict').strip().rstrip(';')})")
    if re.search(r"\bapps\b", body):
        ctes.append(f"apps AS ({_text('clean_listings').strip().rstrip(';')})")
    if not ctes:
        return body
    if re.match(r"(?i)with\s", body):
        return "WITH " + ", ".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ", ".join(ctes) + "\n" + body
