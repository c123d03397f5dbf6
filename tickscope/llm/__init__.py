"""Text-corpus operators for preparing language-model training data.

Every module holds one operator on DataFrames of documents and a job taking
``(spark, data_dir)`` that applies it to a whole table. Nothing else in the
library imports this subpackage.
"""
