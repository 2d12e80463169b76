"""Training-data preparation on Spark: extraction, filtering, deduplication and packing of web text.

Each module holds one operator with its own general interface; ``jobs`` applies the operators to
a folder of tables. Nothing outside this subpackage imports it.
"""
