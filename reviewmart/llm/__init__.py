"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables.  All heavy steps run as Spark jobs whose tasks hold a
bounded batch of rows.
"""
