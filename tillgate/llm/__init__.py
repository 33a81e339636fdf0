"""Text corpus preparation for language model training.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory.

- ``quality``, ``toxicity``, ``languages`` and ``language_model`` train models that score or
  classify documents.
- ``similarity``, ``repeats`` and ``contamination`` detect near-duplicates, repeated passages and
  benchmark contamination.
- ``token_counts``, ``mixing`` and ``search`` provide token counting, source mixing and search for
  the remaining documents.

A document table has a long ``doc_id`` column and a ``text`` column. Unless documented otherwise,
an operator returns one row per input row (including duplicates), treats null text as empty, passes
other columns through, and overwrites input columns that share a name with its output columns.
"""
