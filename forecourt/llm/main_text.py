"""Main text extraction from web pages, using a decision tree to classify blocks as content or boilerplate.

Content blocks are long, have few links and appear next to other content, while menus and teasers are short and
link-heavy (Kohlschütter et al., "Boilerplate Detection using Shallow Text Features", 2010). The tree combines these
features of a block and its neighbours with signals from the page's semantic markup, and is also trained to handle
pages without such markup.
"""

import csv
from collections.abc import Iterable, Mapping, Sequence
from importlib.resources import files
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from forecourt.llm.html_blocks import Block, Region, extract_text_blocks
from forecourt.llm.texts import apply_text_udf
from forecourt.llm.trees import Forest, fit_decision_tree

_HEADING_RANKS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
_PROSE_TAGS = {"p", "blockquote", "pre"}
# Articles shorter than this fraction of the remaining main text are treated as teasers for other pages.
_MIN_ARTICLE_SHARE = 0.25


def _markup_signals(regions: np.ndarray, non_link_words: np.ndarray) -> np.ndarray:
    """Return 1 for each block inside the marked-up main content, -1 if outside, and 0 if the markup gives no signal."""
    main_words, article_words = (
        non_link_words[regions == region].sum()
        for region in (Region.MAIN, Region.ARTICLE)
    )
    if not main_words and not article_words:
        return np.where(regions < Region.UNMARKED, -1, 0)
    return np.where(
        regions
        >= (
            Region.ARTICLE
            if article_words >= main_words * _MIN_ARTICLE_SHARE
            else Region.MAIN
        ),
        1,
        -1,
    )


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature row per block: its markup, and the word count and link density of it and both neighbours."""
    padded = np.array(
        [(0, 0.0), *((block.words, block.link_density) for block in blocks), (0, 0.0)]
    )
    current = padded[1:-1]
    signals = _markup_signals(
        np.array([block.region for block in blocks]),
        current[:, 0] * (1 - current[:, 1]),
    )
    heading_ranks = [_HEADING_RANKS.get(block.tag, 0) for block in blocks]
    is_prose = [block.tag in _PROSE_TAGS for block in blocks]
    return np.column_stack(
        [signals, heading_ranks, is_prose, current, padded[:-2], padded[2:]]
    )


def load_labelled_blocks() -> list[dict[str, str]]:
    """Load the bundled training data: hand-labelled blocks from synthetic pages with common layouts."""
    return list(
        csv.DictReader(
            (files(__package__) / "labelled_blocks.csv")
            .read_text(encoding="utf-8")
            .splitlines()
        )
    )


def fit_block_classifier(
    training_rows: Iterable[Mapping], max_depth: int = 7, min_rows: int = 2
) -> Forest:
    """Fit the decision tree on a small table of blocks in page order, such as ``load_labelled_blocks()``.

    Each row has ``page``, ``tag``, ``region``, ``words``, ``link_density`` and the binary label ``content``. Every page
    is augmented with a copy without regions and a content-only copy, so that the tree generalizes to pages without
    semantic markup or boilerplate.
    """
    features, labels = [], []
    for _, page in groupby(training_rows, itemgetter("page")):
        rows = list(page)
        blocks = [
            Block(
                "",
                row["tag"],
                Region[row["region"].upper()],
                int(row["words"]),
                float(row["link_density"]),
            )
            for row in rows
        ]
        unmarked_blocks = [block._replace(region=Region.UNMARKED) for block in blocks]
        page_labels = [int(row["content"]) for row in rows]
        features += map(
            block_features,
            (blocks, unmarked_blocks, list(compress(unmarked_blocks, page_labels))),
        )
        labels += page_labels + page_labels + [1] * sum(page_labels)
    return fit_decision_tree(
        np.vstack(features), np.array(labels), max_depth, min_rows, ask_first=0
    )


def extract_main_text(pages: DataFrame, classifier: Forest) -> DataFrame:
    """Add a ``text`` column with the content blocks of each full ``html`` page, in page order and one per line.

    Pages that are null, empty or have no content get an empty string, and malformed HTML is parsed on a best-effort
    basis. All rows are preserved, including duplicates, as are all columns except an existing ``text``.
    """

    def extract_page_text(html: str) -> str:
        blocks = extract_text_blocks(html)
        return "\n".join(
            block.text
            for block in compress(
                blocks, classifier.predict(block_features(blocks)) > 0.5
            )
        )

    return pages.withColumn("text", apply_text_udf(extract_page_text, "html", "string"))
