"""Main content extraction from raw HTML, in a single stage with no shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit

from tagloom.llm.kernels.arrays import rebatch_by_size
from tagloom.llm.kernels.tag_paths import main_text


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's main text and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Content is selected by tag-path ratios (see ``kernels.tag_paths``). Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document
    order; ``<br>`` ends a block. Pages that are null, empty or have no content yield empty text.
    Malformed HTML is parsed on a best-effort basis. Null ids, null URLs and duplicate rows are
    preserved.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            texts = [main_text(html, threshold) for html in batch["text"].to_pylist()]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    df = pages.select(
        pages[id_col].alias("page_id"),
        pages[url_col].alias("url"),
        coalesce(pages[html_col], lit("")).alias("text"),
    )
    return df.mapInArrow(extract, df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )
