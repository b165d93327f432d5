"""Operators for preparing text corpora: counting, filtering, de-duplicating, encoding and storing documents.

Every module holds one operator as a DataFrame function and one job that
applies it to a folder of tables.
"""
