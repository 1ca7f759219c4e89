"""Reference SQL kept beside the jobs: what a job returns, stated as plain SQL over the input tables."""

from __future__ import annotations

from importlib.resources import files


PACKAGES = ("entwine.plans", "entwine.streaming")


def read_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside the job that computes it."""
    for package in PACKAGES:
        path = files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL named {name!r}")
