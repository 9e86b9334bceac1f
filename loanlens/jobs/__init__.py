"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the delivered tables
``loan_origination``, ``loan_performance``, ``field_catalog`` and
``zero_balance_codes`` from ``<tables_dir>/<name>.parquet``, and returns its
result as a DataFrame. Jobs that publish a table write it under the session's
checkpoint folder (see :mod:`loanlens.session`) and return the table read back.

Some jobs carry a DuckDB SQL statement of the same result, kept as a ``.sql``
file next to the jobs' modules; :func:`reference_sql` loads it.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``loanlens/jobs/<name>.sql``: the result stated in SQL over views named like
    the delivered tables. ``{other_job}`` in it stands for that job's statement."""
    text = resources.files("loanlens.jobs").joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"({reference_sql(other[1])})", text)


def reference_sql_names() -> list[str]:
    folder = resources.files("loanlens.jobs")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
