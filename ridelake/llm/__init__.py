"""Jobs that prepare text, pages and embeddings as training data for language models.

Each module holds one operator with its own docstring: what it computes,
how the work is spread over the cluster, and what it does with nulls,
empty texts, ties and repeated rows. ``jobs`` applies the operators to the
tables of a data set.
"""
