"""Training-corpus preparation: filtering, deduplication, search, mixing, sharding and packing.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing else in the library depends on this subpackage.
"""
