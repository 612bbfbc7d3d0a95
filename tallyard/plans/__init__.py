"""The jobs, one package per subject.

A job is a function of a session and a ``source`` (see ``sources.readers.read_table``) that returns
a DataFrame. The ``sql`` module of each package states the same results in plain DuckDB SQL, as a
second opinion for the tests.
"""
