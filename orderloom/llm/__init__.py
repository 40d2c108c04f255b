"""Text corpus preprocessing for language model training. See this package's ``README.md``.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
select only the columns they need, so extra input columns cannot cause name collisions. Null text
is treated as an empty string.
"""
