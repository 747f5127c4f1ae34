"""starloom.llm: operators that turn raw text tables into language-model training data.

Each module holds one operator with its general interface; :mod:`starloom.llm.queries` applies
the operators to whole tables of a data folder. Nothing outside this package imports it.
"""
