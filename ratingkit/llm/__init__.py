"""Operators that turn a crawled text corpus into training data.

Each module holds one operator on Spark DataFrames; ``queries`` applies them
to the tables of a folder.
"""
