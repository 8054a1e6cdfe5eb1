"""Operators that prepare web text for language-model training.

Each module holds one operator over a table of documents (or pages) and a
``*_job(spark, data_dir)`` form that loads the tables it needs. Nothing else in
the library depends on this subpackage.
"""
