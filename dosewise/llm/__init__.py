"""Text-corpus operators: cleaning, deduplicating, mixing and encoding documents.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the tables of a data folder. A ``documents`` table
has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""
