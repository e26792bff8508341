"""Text corpus preprocessing for language model training, from crawl archives to token ids.

Nothing else in the library depends on this package. Its README describes the operators, and
:mod:`tallyframe.llm.queries` applies each of them to its input table.
"""
