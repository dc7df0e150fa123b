"""Text preprocessing for language model training. Nothing else in the library depends on it.

- ``warc``, ``html``: web archives and main text extraction
- ``language``, ``quality``: document filtering
- ``jaccard``, ``embeddings``: lexical and embedding-based near-duplicate detection
- ``pii``, ``secrets``: detection of spans to redact
- ``mixing``, ``packing``: mixing documents and packing them into training sequences
- ``jobs``: jobs that apply each operator to a stored table
"""
