"""Reusable DataFrame transformations for building jobs.

Any key may be skewed: the walk-in card, the entry ticket or one club can each make up a third of a
table. Facts are therefore aggregated before joining, joins use ``keys.skew_aware_join``, and
windows over a key's history use ``sequences`` or ``intervals`` to split it into smaller partitions.
"""
