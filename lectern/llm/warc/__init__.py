"""Read and write web archives (WARC 1.1), and assemble their records into captures."""

from lectern.llm.warc.captures import assemble_captures, with_originals
from lectern.llm.warc.reading import read_records
from lectern.llm.warc.writing import page_records, write_archives

__all__ = [
    "assemble_captures",
    "page_records",
    "read_records",
    "with_originals",
    "write_archives",
]
