"""Main text extraction from web pages, using boosted trees to classify DOM nodes."""

from ludorec.llm.html.extraction import (
    default_extractor,
    extract_main_text,
    fit_extractor,
)

__all__ = ["default_extractor", "extract_main_text", "fit_extractor"]
