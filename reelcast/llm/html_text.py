"""Extract visible text from HTML pages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelcast.llm.html_layout import render
from reelcast.llm.html_tree import parse_page
from reelcast.llm.runtime import with_batch_columns, text_or_empty


def extract_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text`` as columns, without a shuffle.

    Paragraphs and headings are separated by a blank line, list items get bullets or numbers, and
    table cells are aligned in columns. Scripts, comments and content hidden by an attribute, an
    inline style or a simple CSS rule are dropped; menus and footers are visible, so they are kept.

    A null or empty page yields empty text and a null title, and malformed markup never raises an
    error. All rows and all other columns are preserved.
    """
    return with_batch_columns(
        pages_df,
        text_or_empty(html_col),
        _extract_titles_and_texts,
        "title string, text string",
    )


def _extract_titles_and_texts(sources: pa.Array) -> dict[str, list[str | None]]:
    titles, texts = [], []
    for page in map(parse_page, np.asarray(sources)):
        titles.append(page.title)
        texts.append(render(page))
    return {"title": titles, "text": texts}
