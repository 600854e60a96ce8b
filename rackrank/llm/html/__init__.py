"""Extract visible text from HTML pages."""

from rackrank.llm.html.extraction import extract_text

__all__ = ["extract_text"]
