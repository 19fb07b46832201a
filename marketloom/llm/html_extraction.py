"""Extract a page's main text by labelling its leaf blocks with a conditional random field (CRF) and Viterbi decoding.

Boilerplate has three states: before, inside and after the article. This lets the CRF learn that a page has a
single article, so prose in a trailing comment section is not misclassified as main text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import crf
from marketloom.llm.frames import clean_text, uniform_hash
from marketloom.llm.html_features import N_LINK_TYPES, PageFeatures, describe
from marketloom.llm.html_layouts import generate_synthetic_pages
from marketloom.llm.texts import split_text_blocks

BEFORE, MAIN, INSET, AFTER = STATES = range(4)
BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_PAGE_BYTES = 256 << 10
PAGES_PER_BATCH = 50
_UNKNOWN_FEATURE = 0


def _build_chains(
    pages: Sequence[PageFeatures], feature_ids: dict[str, int]
) -> crf.Chains:
    block_features = [features for page in pages for features in page.features]
    return crf.Chains(
        lengths=np.array([len(page.texts) for page in pages], np.int64),
        links=np.fromiter(chain.from_iterable(page.links for page in pages), np.intp),
        feature_counts=np.fromiter(map(len, block_features), np.int64),
        features=np.fromiter(
            map(
                feature_ids.get,
                chain.from_iterable(block_features),
                repeat(_UNKNOWN_FEATURE),
            ),
            np.intp,
        ),
    )


@dataclass(frozen=True)
class Extractor:
    feature_numbers: dict[str, int]
    field: crf.Crf

    def extract(self, html_docs: Sequence[str]) -> list[str]:
        pages = list(map(describe, html_docs))
        chains = _build_chains(pages, self.feature_numbers)
        main_masks = np.split(
            self.field.decode(chains) == MAIN, np.cumsum(chains.lengths)
        )
        return [
            BLOCK_SEPARATOR.join(compress(page.texts, mask.tolist()))
            for page, mask in zip(pages, main_masks)
        ]


def _align_labels(page: PageFeatures, target_text: str) -> np.ndarray:
    """Label each block of the page by matching it, in order, against the blocks of the expected main text."""
    target_blocks = [
        " ".join(block.split()) for block in target_text.split(BLOCK_SEPARATOR)
    ]
    main_indices, page_texts = [], set(page.texts)
    target_blocks = [block for block in target_blocks if block in page_texts]
    for index, text in enumerate(page.texts):
        if (
            len(main_indices) < len(target_blocks)
            and text == target_blocks[len(main_indices)]
        ):
            main_indices.append(index)
    states = np.full(len(page.texts), BEFORE)
    if main_indices:
        (
            states[main_indices[0] : main_indices[-1]],
            states[main_indices[-1] :],
            states[main_indices],
        ) = (INSET, AFTER, MAIN)
    return states


def sample_pages(
    pages_df: DataFrame, max_pages: int, max_page_bytes: int = MAX_TRAINING_PAGE_BYTES
) -> DataFrame:
    """Sample up to `max_pages` distinct rows by the hash of `html`, skipping pages larger than `max_page_bytes`."""
    candidates_df = pages_df.filter(
        (F.octet_length("html") <= max_page_bytes)
        & (uniform_hash("html") * pages_df.count() < 2 * max_pages)
    )
    return candidates_df.distinct().orderBy(uniform_hash("html")).limit(max_pages)


def train(labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Extractor:
    """Train an extractor on rows selected by `sample_pages`, skipping those with a null `html` or `main_text`.

    If there are no labelled pages, the extractor returns an empty string for every page.
    """
    rows = sample_pages(
        labelled_df.select("html", "main_text").dropna(), max_pages
    ).collect()
    examples = [
        (page, _align_labels(page, row.main_text))
        for row in rows
        if (page := describe(row.html)).texts
    ]
    feature_names = sorted(
        {
            name
            for page, _ in examples
            for features in page.features
            for name in features
        }
    )
    feature_ids = {
        name: index
        for index, name in enumerate(feature_names, start=_UNKNOWN_FEATURE + 1)
    }
    chunks = (
        zip(*examples[start : start + PAGES_PER_BATCH])
        for start in range(0, len(examples), PAGES_PER_BATCH)
    )
    batches = [
        (_build_chains(pages, feature_ids), np.concatenate(states))
        for pages, states in chunks
    ]
    return Extractor(
        feature_ids, crf.fit(batches, len(feature_ids) + 1, N_LINK_TYPES, len(STATES))
    )


def _extract_article_text(html: str) -> str | None:
    """Return the text of a page's `<article>`, or None if its structure is ambiguous.

    The article must contain only one headline and paragraphs, apart from explicitly marked boilerplate.
    """
    page = describe(html)
    article_blocks = [
        block
        for block in zip(page.texts, page.features)
        if {"in article", "content zone"} <= set(block[1])
    ]
    has_plain_body = all(
        {"content p", "in div", "in section"} & set(features) == {"content p"}
        for _, features in article_blocks[1:]
    )
    if article_blocks and "content h1" in article_blocks[0][1] and has_plain_body:
        return BLOCK_SEPARATOR.join(text for text, _ in article_blocks)
    return None


def bootstrap_labels(
    spark: SparkSession,
    pages_df: DataFrame,
    n_synthetic: int = 1_200,
    n_real: int = 300,
) -> DataFrame:
    """Build training data from synthetic pages and up to `n_real` pages weakly labelled by their `<article>` markup."""
    real_pages = [
        (html, _extract_article_text(html))
        for (html,) in sample_pages(pages_df.select("html"), n_real).collect()
    ]
    rows = [
        {"html": html, "main_text": text}
        for html, text in [*generate_synthetic_pages(n_synthetic), *real_pages]
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"html": pa.string(), "main_text": pa.string()})
        )
    )


def main_text(extractor: Extractor, html: Column | str = "html") -> Column:
    """Extract the main-text blocks of a full page, in document order and separated by blank lines.

    Returns an empty string if the page is null, empty or all boilerplate, or if labellings tie.
    """

    def extract_batch(html_docs: pa.Array) -> pa.Array:
        chunks = split_text_blocks(html_docs)
        return pa.concat_arrays(
            [
                pa.array(extractor.extract(chunk.to_pylist()), pa.string())
                for chunk in chunks
            ]
        )

    return F.arrow_udf(extract_batch, "string")(clean_text(html))
