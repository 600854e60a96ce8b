"""Extract text from a DataFrame of HTML pages. Rendering is map-only, so there is no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from rackrank.llm.frames import text_or_empty, with_struct_fields
from rackrank.llm.html.layout import render
from rackrank.llm.html.tree import parse
from rackrank.llm.tasks import text_udf_column

RENDERED_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the `title` and all visible `text` of each row's `html`.

    Paragraphs are separated by a blank line, list items get markers and indents, table cells are
    aligned in columns, and preformatted text keeps its spacing. Menus and footers are visible, so
    they are retained; the quality rules remove them downstream.

    Accepts any markup, including malformed, long or deeply nested pages. Null or empty HTML yields
    empty text, and a missing title yields null. Duplicate rows produce identical output. Other
    columns, including nulls, pass through unchanged unless an output column has the same name.
    """
    rendered = text_udf_column(
        pages.sparkSession,
        _render_pages,
        "title string, text string",
        text=text_or_empty("html"),
    )
    return with_struct_fields(pages, rendered)


def _render_pages(batch: pa.RecordBatch) -> pa.Array:
    return pa.array(
        [
            (page.title, render(page.body))
            for page in map(parse, batch["text"].to_pylist())
        ],
        RENDERED_PAGE_TYPE,
    )
