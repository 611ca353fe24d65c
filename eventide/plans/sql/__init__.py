"""DuckDB SQL stating what each batch job over the log returns.

Each file computes one job's result from the stored tables registered as views
under their own names (``event_log``, ``log_changes``); the tests run it next to
the Spark job and compare the two.  Jobs over the raw feed have no SQL here:
their strict JSON rule is checked against a Python validator instead.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
