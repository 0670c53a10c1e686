"""Preparing a text corpus for language-model training: rules, scores, duplicates, mixing, packing.

Each module holds one operator with its own interface; ``tidemark.llm.queries`` applies them to
a folder of tables. Unless a docstring says otherwise, a null text counts as an empty one,
repeated rows are treated as documents of their own, an empty table gives an empty result with
the same columns, and input columns named like a result column are replaced by it.
"""
