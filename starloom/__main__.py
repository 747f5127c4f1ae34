"""Run one job over an extract folder from the command line.

    python -m starloom <job> <folder> [<output-folder>]

``<folder>`` holds the extract as ``<table>.parquet``. Without an output folder the first rows
are printed; with one, the whole result is written there as Parquet. ``python -m starloom``
alone lists the jobs.
"""

from __future__ import annotations

import inspect
import sys

from .plans import jobs


def available() -> dict[str, object]:
    """Public functions of :mod:`starloom.plans.jobs` taking ``(spark, folder)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    table = available()
    if len(args) < 2 or args[0] not in table:
        print(__doc__)
        print("jobs:", ", ".join(sorted(table)))
        return 2
    from .session import build_session
    spark = build_session(f"starloom-{args[0]}")
    result = table[args[0]](spark, args[1])
    if len(args) > 2:
        result.write.mode("errorifexists").parquet(args[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
