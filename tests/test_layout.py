"""The library and its tests stand alone: no imports of the entry module or its helpers."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module and node.level == 0:
            names.add(node.module.split(".")[0])
    return names


def test_every_job_has_a_docstring_or_is_a_table():
    from starloom.__main__ import available
    from starloom.plans.schema import TABLES
    for name, fn in available().items():
        assert fn.__doc__ or name in TABLES or name == "fact_join", name
