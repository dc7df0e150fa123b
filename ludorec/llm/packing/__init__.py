"""Pack tokenised documents into training sequences using best-fit bin packing and local search."""

from ludorec.llm.packing.sequences import assemble_sequences, pack_pieces
from ludorec.llm.packing.tokens import cut_into_pieces

__all__ = ["assemble_sequences", "cut_into_pieces", "pack_pieces"]
