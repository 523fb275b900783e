"""Training-data preparation: sharding, cleaning, deduplication, personal data, tokenising, packing, vector and text search, url filters and spelling.

Each module holds one operator (``DataFrame -> DataFrame``) and the job that
applies it to the ``documents`` or ``embeddings`` table.  Nothing outside this
subpackage imports it.
"""
