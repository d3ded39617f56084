"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation; there is no Python UDF anywhere.
"""
