"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents (or pages, or vectors); ``queries`` applies
them to the standard tables with production settings. Text statistics are computed over every whole
document. Where an operator needs numpy, it works on Arrow batches inside Spark tasks, in blocks of
bounded size, and Spark moves the rows.
"""
