"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed over its neighbours, and a threshold splits the lines into
two clusters. The high-ratio cluster identifies the element containing the article. Within that
element, short lines such as headings and list items are also kept despite their low ratios.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.llm.html_lines import PROSE_TAGS, Element, Line, Page
from quejario.llm.tasks import make_arrow_udf, sanitize_text

SMOOTHING_SIGMA = 1.0

# A parent outweighs its top child once the other children total two thirds of that child's text.
_PARENT_WEIGHT_FACTOR = 0.6

_RADIUS = round(2 * SMOOTHING_SIGMA)
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / SMOOTHING_SIGMA) ** 2
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `pages` with `html` replaced by its main `text` and that text's `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Whitespace within a block is collapsed, and blocks are separated by a blank line. Null
    pages, empty pages and pages without an article produce an empty string. All rows are preserved,
    and existing `text` and `n_chars` columns are overwritten. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in batch], pa.string())

    text = make_arrow_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html")
    )
    extracted = pages.withColumn("text", text).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    page = Page(html)
    if wrappers := page.wrappers:
        page = Page(html, unmarked=wrappers)
    scope = _find_declared_article(page)
    ratios = np.array(
        [_text_to_tag_ratio(line) * scope.holds(line.block) for line in page.lines]
    )
    if not ratios.any():
        return ""
    smoothed = smooth(np.log1p(ratios))
    threshold = min(cluster_threshold(smoothed), smoothed[ratios > 0].max())
    in_cluster = ((smoothed >= threshold) & (ratios > 0)).tolist()

    containers = _find_containers(page.lines)
    weights: Counter[Element] = Counter()
    for line, container, is_content in zip(page.lines, containers, in_cluster):
        if is_content:
            weights[container] += len(line.content) - line.link_chars
    region = scope if scope.tag == "article" else _find_top_weighted_element(weights)
    region = (
        region.article if region.article and region.article.tag == "article" else region
    )

    def is_main_text(line: Line, container: Element, is_content: bool) -> bool:
        if not line.content or not scope.holds(line.block):
            return False
        if not region.holds(line.block):
            return line.block.tag == "h1" and scope is not page.root
        is_near_content = (
            container is region or container in weights or container.tag == "td"
        )
        if 2 * line.link_chars > len(line.content):
            return is_near_content and line.block.tag in ("p", "h1")
        is_prose = is_near_content and line.block.tag in PROSE_TAGS
        return is_content or is_prose or region.tag == "article"

    candidates = zip(page.lines, containers, in_cluster)
    return "\n\n".join(
        line.content for line, *context in candidates if is_main_text(line, *context)
    )


def smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with symmetric padding."""
    padded = np.pad(values, _RADIUS, mode="symmetric")
    return np.convolve(padded, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum(), mode="valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Split `values` with exact 2-means and return the minimum of the upper cluster."""
    ordered = np.sort(values)
    if len(ordered) < 2:
        return float(ordered[0])
    n_lower = np.arange(1, len(ordered))
    separation = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        n_lower * n_lower[::-1]
    )
    return float(ordered[separation.argmax() + 1])


def _text_to_tag_ratio(line: Line) -> float:
    return max(len(line.content) - line.link_chars, 0) / max(line.tags, 1)


def _find_declared_article(page: Page) -> Element:
    """Return the element unambiguously marked up as the main content, or else the page root."""
    for headline in page.headlines:
        if headline.article and not (headline.is_furniture or headline.is_unseen):
            return headline.article
    candidates = [
        element
        for element in page.articles
        if element.chars and not element.is_furniture
    ]
    is_nested = all(
        outer.holds(inner) for outer, inner in zip(candidates, candidates[1:])
    )
    if not candidates or not is_nested:
        return (
            candidates[0]
            if candidates and candidates[0].tag != "article"
            else page.root
        )
    return next(
        (element for element in candidates if element.tag == "article"), candidates[0]
    )


def _find_containers(lines: list[Line]) -> list[Element]:
    """Return each line's nearest enclosing container, skipping paragraph-like elements."""
    lines_per_block = Counter(line.block for line in lines)
    containers = []
    for line in lines:
        element = line.block
        if (
            lines_per_block[element] == 1
            and element.article is not element
            and element.parent
        ):
            element = element.parent.block
        containers.append(element.container)
    return containers


def _find_top_weighted_element(weights: Counter[Element]) -> Element:
    """Propagate a fraction of each weight to the parent and return the highest-weighted element."""
    totals = dict(weights)
    heap = [(-element.first, element) for element in totals]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, element = heapq.heappop(heap)
        parent = element.parent.block
        if parent not in totals:
            heapq.heappush(heap, (-parent.first, parent))
        totals[parent] = totals.get(parent, 0) + _PARENT_WEIGHT_FACTOR * totals[element]
    return max(totals, key=totals.get)
