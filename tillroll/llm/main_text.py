"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.block_features import (
    BOILERPLATE_MARKS,
    block_features,
    find_main_landmark,
    extract_marked_blocks,
)
from tillroll.llm.chain_crf import ChainCrf, fit_crf
from tillroll.llm.page_blocks import Block
from tillroll.llm.rows import sanitize_utf8

# Prior weights. Training is initialised from these and regularised towards them.
PRIOR_CRF = ChainCrf(
    weights={
        "marked inside=True": 6.0,
        "marked inside=False": -6.0,
        "marked furniture": -16.0,
        "marked form": -16.0,
        "marked signposted": -16.0,
        "marked notice": -12.0,
        "plain furniture": -16.0,
        "plain form": -8.0,
        "plain signposted": -16.0,
        "plain notice": -12.0,
        "plain card": -8.0,
        "plain content": 1.5,
        "plain densest=True": 3.0,
        "plain densest=False": -3.0,
        "plain links=3": -3.0,
        "plain links=4": -7.0,
        "plain copyright": -4.0,
        "plain tag=h1": 3.0,
    },
    transitions=[[0.5, -0.5], [-0.5, 0.5]],
)
_MAX_BLOCKS_PER_CHAIN = 48
_MIN_DISTINCTIVE_CHARS = 40


def train_extractor(
    pages: DataFrame,
    main_text_col: str | None = None,
    max_pages: int = 500,
    max_chains: int = 2000,
    penalty: float = 0.1,
) -> ChainCrf:
    """Fit the CRF on the ``html`` column of a hash-based sample of at most ``max_pages`` distinct pages.

    If ``main_text_col`` is given, it holds the reference text, and blocks found in it are labelled as content.
    Otherwise labels come from pages with an ``article`` or ``main`` element: non-boilerplate blocks inside it are
    content. Such pages are also included with that element masked, so the model generalises to pages without one.

    Pages are split into chains of up to 48 blocks, and at most ``max_chains`` chains are used. Returns
    ``PRIOR_CRF`` if there are no labelled pages.
    """

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            chains = list(
                _build_labelled_chains(
                    extract_marked_blocks(page["html"]), page["answer"]
                )
            )
            if chains:
                yield pa.RecordBatch.from_pylist(
                    [{"lot": page["lot"], **chain} for chain in chains]
                )

    reference_text = (
        F.col(main_text_col) if main_text_col else F.lit(None).cast("string")
    )
    valid_pages = pages.where(
        F.col("html").isNotNull()
        & (reference_text.isNotNull() if main_text_col else F.lit(True))
    )
    valid_pages = valid_pages.select(
        F.xxhash64("html", reference_text).alias("lot"),
        sanitize_utf8("html"),
        reference_text.alias("answer"),
    )
    sampled_keys = F.broadcast(
        valid_pages.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    sample = valid_pages.join(sampled_keys, "lot").dropDuplicates(["lot"])
    chains = sample.mapInArrow(
        label_pages, "lot long, features array<array<string>>, labels array<long>"
    )
    chains = (
        chains.orderBy(F.xxhash64("lot", "features", "labels"))
        .limit(max_chains)
        .toArrow()
    )
    return fit_crf(
        chains["features"].to_pylist(), chains["labels"].to_pylist(), PRIOR_CRF, penalty
    )


def main_text_column(model: ChainCrf, html_col: str = "html") -> Column:
    """Return the text of the blocks that Viterbi decoding labels as content, space-separated and in page order.

    Returns an empty string for null or empty pages and pages without content. Malformed HTML is parsed leniently,
    in linear time. Only the HTML is read, so ids, duplicate rows and other columns do not affect the result.
    """

    def extract_batch(pages):
        return pa.array(
            [extract_main_text(model, page.as_py() or "") for page in pages],
            pa.string(),
        )

    return F.arrow_udf(extract_batch, "string")(sanitize_utf8(html_col))


def extract_main_text(model: ChainCrf, html: str) -> str:
    blocks = extract_marked_blocks(html)
    labels = model.viterbi(block_features(blocks, find_main_landmark(blocks)))
    return " ".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def _build_labelled_chains(
    blocks: list[Block], reference_text: str | None
) -> Iterator[dict]:
    landmark = find_main_landmark(blocks)
    if reference_text is not None:
        labels = _label_blocks_by_text(blocks, reference_text)
    elif landmark:
        labels = [
            int(block.place.marks & {landmark, *BOILERPLATE_MARKS} == {landmark})
            for block in blocks
        ]
    else:
        return
    for visible_landmark in dict.fromkeys([landmark, None]):
        features = block_features(blocks, visible_landmark)
        for start in range(0, len(blocks), _MAX_BLOCKS_PER_CHAIN):
            yield {
                "features": features[start : start + _MAX_BLOCKS_PER_CHAIN],
                "labels": labels[start : start + _MAX_BLOCKS_PER_CHAIN],
            }


def _label_blocks_by_text(blocks: list[Block], reference_text: str) -> list[int]:
    """Label a block as content if it matches the reference text at the cursor. Long blocks may also match later."""
    reference_text = f"{' '.join(reference_text.split())} "
    cursor = 0
    labels = []
    for block in blocks:
        search_end = (
            len(reference_text)
            if len(block.text) >= _MIN_DISTINCTIVE_CHARS
            else cursor + len(block.text) + 1
        )
        match_start = reference_text.find(f"{block.text} ", cursor, search_end)
        labels.append(int(match_start >= 0))
        cursor = match_start + len(block.text) + 1 if match_start >= 0 else cursor
    return labels
