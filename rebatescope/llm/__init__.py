"""Operators that turn raw text corpora into training data for language models.

Each module holds one operator as DataFrame functions with documented results
for odd input, and a job that applies it to a table set: ``(spark, tables_dir)``.
"""
