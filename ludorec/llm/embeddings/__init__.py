"""Near-duplicate vector detection using an inverted multi-index and exact verification."""

from ludorec.llm.embeddings.linking import Search, link_vectors

__all__ = ["Search", "link_vectors"]
