"""Operators that prepare text corpora for training language models.

They read ``doc_id`` and ``text`` from a document table, or ``page_id``, ``url`` and ``html`` from a page table. Null
text is treated as empty, invalid UTF-8 bytes are replaced with U+FFFD, and texts are never truncated. The rest of the
library doesn't depend on this package.
"""
