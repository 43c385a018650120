"""Operators that prepare text corpora for language-model training.

Each module is one operator: functions from DataFrame to DataFrame with a general
interface, and a ``run_*`` job that applies it to a whole delivered table.
"""
