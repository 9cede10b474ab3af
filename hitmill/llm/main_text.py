"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

The paragraphs of an article share the same path from the root, and contain far more text and punctuation
than the blocks on any other path. Both are therefore aggregated per path, and each ratio is then

1. weighted by the path's markup: articles are boosted, and containers named like ads are penalized;
2. smoothed over the path tree, so that headings, lists and tables benefit from adjacent prose;
3. fused with the other into one score, which is thresholded relative to the page's highest score.

A block is content if and only if its path passes the threshold. Pages are independent, so no shuffle is needed.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hitmill.llm.html_blocks import parse_blocks
from hitmill.llm.tag_paths import TagPaths
from hitmill.llm.texts import apply_text_udf

# A path is content if its score is at least this fraction of the page's highest score.
THRESHOLD = 0.4

# One character of plain text scores 1. A page on which no path reaches this score contains only boilerplate.
MIN_SCORE = 0.5

# Weights of the text ratio and the punctuation ratio in their geometric mean.
_FUSION_WEIGHTS = np.array([0.75, 0.25])


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Return a page's content blocks in document order, one per line, with character references decoded.

    Null pages and pages without content yield an empty string. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows are processed independently, other columns are ignored, and empty input produces empty output.
    """
    return apply_text_udf(
        lambda pages: [_extract_text(page, threshold) for page in pages.to_pylist()],
        pa.string(),
        html,
    )


def _extract_text(html: str, threshold: float) -> str:
    blocks, elements = parse_blocks(html)
    paths = TagPaths(blocks, elements)
    scores = _path_scores(paths)
    is_content = scores >= max(threshold * scores.max(), MIN_SCORE)
    return "\n".join(
        block.text for block in itertools.compress(blocks, is_content[paths.of_blocks])
    )


def _path_scores(paths: TagPaths) -> np.ndarray:
    weighted = paths.ratios * paths.weights[:, None]
    smoothed = np.array(
        [_smooth_ratios(ratios, paths) for ratios in weighted.T.tolist()]
    )
    return (smoothed.T**_FUSION_WEIGHTS).prod(axis=1)


def _smooth_ratios(ratios: list[float], paths: TagPaths) -> list[float]:
    """Propagate ratios through the path tree with a decay at each step, keeping the maximum for each path."""
    for source, target, decay in paths.steps:
        ratios[target] = max(ratios[target], decay * ratios[source])
    return ratios
