"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame-to-DataFrame function, and
:mod:`crosstally.llm.jobs` applies them to a folder of tables. Operators read
only the columns they name, so further columns of any name do no harm.
"""
