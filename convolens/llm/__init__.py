"""Corpus preparation for training language models.

Each module holds one operator over DataFrames of documents, embeddings or
conversations; ``queries`` applies them to a folder of tables.
"""

from convolens.functions.shipping import ship_module

ship_module(__name__)
