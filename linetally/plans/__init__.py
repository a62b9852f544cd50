"""Queries and jobs built from the operators, one function per query.

Query functions take ``(spark, data_dir)``, read the tables they need from
``data_dir`` and return a lazy DataFrame; jobs read and write files.
"""
