"""Text corpus preprocessing for language-model training. Nothing else in cartloom depends on this package.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns preserve all input rows and
columns, except that an added column overwrites an input column of the same name.
"""
