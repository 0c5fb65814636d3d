"""Operators for preparing language-model training data with Spark.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to whole tables in a data folder.
"""
