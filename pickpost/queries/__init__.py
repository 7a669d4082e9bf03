"""Every job and report as a function of a session and a folder of input tables.

Jobs that store something do so in a scratch folder of their own; use :mod:`pickpost.plans` and
:mod:`pickpost.streaming` to choose where. The ``*_sql`` modules state the same results in plain
DuckDB SQL, as an independent check.
"""
