"""Extract the main text of web pages by removing site templates and boilerplate.

The first pass hashes every element subtree and counts the hashes per host. The second pass
removes subtrees that recur on many pages of the same host. This misses templates on sites with
few pages, as well as comments and adverts that vary by page, so elements marked up as
boilerplate are also removed, and article or main regions are preferred when present.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import null_to_empty
from starmill.llm.html_outline import Element, Outline
from starmill.llm.tasks import split_batches, ship_library
from starmill.llm.url_filter import extract_host
from starmill.operators.joins import lookup_join
from starmill.operators.staging import materialize

_HEADINGS = ("h1", "h2", "h3")

# Sentinel subtree hash added to every page, so its count is the host's page count.
_PAGE_COUNT_SENTINEL = -1


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number and fraction of a host's pages that must contain a template subtree."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    threshold: TemplateThreshold = TemplateThreshold(pages=3, share=0.3),
    article_threshold: TemplateThreshold = TemplateThreshold(pages=6, share=0.8),
) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_blocks`` (the number of
    template blocks removed). Text blocks are joined with single spaces.

    Articles often share quotes and standard lines, so a subtree inside an article region must
    also meet ``article_threshold`` to be removed.

    Null or empty HTML yields empty text, and long pages are not truncated. Pages with no host
    share no template. Duplicate pages count once towards the thresholds, but every input row
    produces an output row, even with a null id. Other columns are ignored, and empty input
    yields an empty result.
    """
    ship_library(pages.sparkSession)
    pages_with_host = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        extract_host(F.col("url")).alias("host"),
        null_to_empty("html").alias("html"),
    )
    templates = materialize(
        detect_site_templates(pages_with_host, threshold, article_threshold)
    )
    return lookup_join(pages_with_host, templates, "host").mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, n_chars long, n_template_blocks long",
    )


def detect_site_templates(
    pages: DataFrame, threshold: TemplateThreshold, article_threshold: TemplateThreshold
) -> DataFrame:
    """Return the ``template`` and ``article_template`` subtree hashes per ``host``.

    Regardless of a host's page count, each array's size is bounded by the mean number of
    subtrees per page divided by the threshold's ``share``.
    """
    subtree_counts = materialize(
        pages.filter(F.col("host") != "")
        .select("host", "html")
        .mapInArrow(_hash_subtrees, "host string, content long, subtrees array<long>")
        .groupBy("host", "content")
        .agg(F.min("subtrees").alias("subtrees"))
        .select(
            "host",
            F.explode(F.array_append("subtrees", _PAGE_COUNT_SENTINEL)).alias(
                "subtree"
            ),
        )
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= threshold.pages)
    )
    is_total = F.col("subtree") == _PAGE_COUNT_SENTINEL
    host_totals = subtree_counts.filter(is_total).select(
        "host", F.col("pages").alias("host_pages")
    )

    def meets_threshold(minimum: TemplateThreshold) -> Column:
        return F.col("pages") >= F.greatest(
            F.lit(minimum.pages), minimum.share * F.col("host_pages")
        )

    return (
        lookup_join(subtree_counts.filter(~is_total), host_totals, "host")
        .filter(meets_threshold(threshold))
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("template"),
            F.collect_list(
                F.when(meets_threshold(article_threshold), F.col("subtree"))
            ).alias("article_template"),
        )
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct subtree hashes and a content hash for deduplication."""
    for batch in split_batches(batches, ["html"]):
        content_hashes, subtree_hashes = [], []
        for outline in map(Outline, batch["html"].to_pylist()):
            content = " ".join(compress(outline.blocks, _classify_blocks(outline)[0]))
            content_hashes.append(xxhash.xxh3_64_intdigest(content) >> 1)
            subtree_hashes.append(
                sorted({element.hash for element in outline.elements})
            )
        subtree_hashes = pa.array(subtree_hashes, pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "content": content_hashes,
                "subtrees": subtree_hashes,
            }
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["html"]):
        texts, template_block_counts = [], []
        for page in batch.select(["html", "template", "article_template"]).to_pylist():
            outline = Outline(page["html"])
            is_content, in_article = _classify_blocks(outline)
            site_template, article_template = set(page["template"] or ()), set(
                page["article_template"] or ()
            )
            template_elements = (
                element
                for element in outline.elements
                if element.hash
                in (article_template if in_article[element.first] else site_template)
            )
            is_template = _block_coverage_mask(outline, template_elements)
            keep_mask = (
                content and not template
                for content, template in zip(is_content, is_template)
            )
            texts.append(" ".join(compress(outline.blocks, keep_mask)))
            template_block_counts.append(sum(is_template))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_chars": [len(text) for text in texts],
                "n_template_blocks": template_block_counts,
            }
        )


def _classify_blocks(outline: Outline) -> tuple[list[bool], list[bool]]:
    """Return two masks based on the markup: content blocks and blocks inside an article."""

    def build_role_mask(role: str) -> list[bool]:
        return _block_coverage_mask(
            outline, (el for el in outline.elements if el.role == role)
        )

    in_article = build_role_mask("article")
    in_main = build_role_mask("main")
    in_heading = _block_coverage_mask(
        outline, (el for el in outline.elements if el.tag in _HEADINGS)
    )
    region_prefix_sums = list(accumulate(map(max, in_article, in_main), initial=0))

    def is_wrapper_form(element: Element) -> bool:
        """Check whether the element is a form containing all article and main blocks.

        Some frameworks wrap the whole page in a single form.
        """
        n_region_blocks = (
            region_prefix_sums[element.end] - region_prefix_sums[element.first]
        )
        return element.tag == "form" and n_region_blocks == region_prefix_sums[-1] > 0

    boilerplate = [el for el in outline.elements if el.role == "furniture"]
    in_header = _block_coverage_mask(
        outline, (el for el in boilerplate if el.tag == "header")
    )
    in_other_boilerplate = _block_coverage_mask(
        outline,
        (el for el in boilerplate if el.tag != "header" and not is_wrapper_form(el)),
    )
    is_candidate = [
        not other and (not header or (heading and article))
        for other, header, heading, article in zip(
            in_other_boilerplate, in_header, in_heading, in_article
        )
    ]
    for region_mask in (in_article, in_main):
        if any(is_content := list(map(min, region_mask, is_candidate))):
            return is_content, in_article
    return is_candidate, in_article


def _block_coverage_mask(outline: Outline, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks contained in any of the given elements."""
    depth_deltas = [0] * (len(outline.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
