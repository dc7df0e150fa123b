"""Write pages to WARC archives and read archives, including segmented and chunked responses."""

from ludorec.llm.warc.reading import read_archives, resolve_revisits
from ludorec.llm.warc.writing import Layout, write_archives

__all__ = ["Layout", "read_archives", "resolve_revisits", "write_archives"]
