"""Preparation of language-model training data: classifiers, joins, scans, token counts and packing.

Each module holds one operator with its general interface and a function of
``(spark, tables_dir)`` that applies it to the stored tables.
"""
