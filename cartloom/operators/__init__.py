"""DataFrame-to-DataFrame operators.

They share three schemas:

* *basket items*: ``basket_id``, ``item_id``; duplicates are allowed, and rows with a null id are ignored.
* *baskets*: one row per ``basket_id``, with its itemset in ``items``.
* *itemsets*: one row per itemset in ``items``, with its size ``k`` and, once counted, ``support_count``.

Multi-pass operators run eagerly and return a checkpointed result.
"""
