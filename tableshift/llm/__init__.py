"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and a thin query of
``(spark, source_dir)`` that applies it to a whole table.
"""
