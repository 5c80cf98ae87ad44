"""Training-data preparation: filters, near-duplicate removal, tokens, packing and sharding.

Each module holds one operator that takes DataFrames and parameters;
``queries`` applies them to a folder of tables.
"""
