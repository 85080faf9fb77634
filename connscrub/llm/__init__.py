"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; `jobs` applies them to a folder of
tables. Texts are always processed whole, and no step gathers an unbounded group
in one task or on the driver.
"""
