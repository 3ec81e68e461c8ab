"""Operators that prepare document collections for language-model training.

Each module holds one operator with its own interface; :mod:`ledgerflow.llm.reports` applies them
to a folder of tables. Nothing outside this package imports it.
"""
