"""Block features for main-text extraction, derived from each block's ancestors, text and position on the page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from marketloom.llm.html_blocks import Block, Element, parse_leaf_blocks

CONTENT = "content"
# Tag names, and keywords in class, id and role attributes, that commonly indicate an element's role.
ROLE_KEYWORDS = {
    CONTENT: "article main content post entry story",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "header": "header masthead topbar logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay paywall disclaimer",
    "advert": "ad ads adv advert advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "form": "form button label fieldset search login newsletter subscribe signup",
    "comment": "comment comments reply replies respond responses discussion",
    "extra": "share sharing social tags byline meta",
    "hidden": "hidden",
}
_ROLE_BY_KEYWORD = {
    keyword: role
    for role, keywords in ROLE_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:\s*$|=|\s+[\w-]+=)|display\s*:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)

_MAX_TREE_STEPS = 3
N_LINK_TYPES = 1 + (_MAX_TREE_STEPS + 1) ** 2


class PageFeatures(NamedTuple):
    """The text, features and link type (encoded DOM path from the previous block) of each block on a page."""

    texts: list[str]
    features: list[list[str]]
    links: list[int]


class _AncestorContext(NamedTuple):
    """Context accumulated from an element and its ancestors.

    `zone` is 'furniture' inside boilerplate such as menus and ads, otherwise 'content' or 'plain'.
    """

    features: frozenset[str] = frozenset()
    zone: str = "plain"
    in_story: bool = False


def _infer_roles(tag: str, attributes: str) -> set[str]:
    tokens = [tag]
    if attributes:
        tokens += map(
            str.lower,
            _NAME_WORD_PATTERN.findall(
                " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            ),
        )
        tokens += ["hidden"] if _HIDDEN_PATTERN.search(attributes) else []
    return {_ROLE_BY_KEYWORD[token] for token in tokens if token in _ROLE_BY_KEYWORD}


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _link_type(source: Element, target: Element) -> int:
    """Encode the steps up and then down the DOM tree from `source` to `target`. 0 is reserved for the page start."""
    up = down = 0
    while source is not target and up + down < 4 * _MAX_TREE_STEPS:
        if source.depth >= target.depth:
            source, up = source.parent, up + 1
        else:
            target, down = target.parent, down + 1
    return (
        1
        + min(up, _MAX_TREE_STEPS) * (_MAX_TREE_STEPS + 1)
        + min(down, _MAX_TREE_STEPS)
    )


def _build_ancestor_contexts(
    blocks: list[Block], elements: list[Element], headline: Block | None
) -> dict[Element, _AncestorContext]:
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element] += len(block.text) - block.linked
    for element in reversed(elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
    headline_ancestors = (
        _self_and_ancestors(headline.element.container) if headline else []
    )
    # A headline may share a small header with its byline, so the story root must contain much more text than it.
    min_story_chars = (
        2 * len(headline.text) if headline and headline.element.tag == "h1" else 0
    )
    story_root = next(
        (
            element
            for element in headline_ancestors
            if prose_chars[element] >= min_story_chars
        ),
        None,
    )
    # An element containing the headline and most of the text is a wrapper, even a form or a "has-sidebar" element.
    wrappers = {
        element
        for element in _self_and_ancestors(story_root)
        if 2 * prose_chars[element] > prose_chars[elements[0]]
    }
    contexts = {None: _AncestorContext()}
    for element in elements:
        features, zone, in_story = contexts[element.parent]
        roles = _infer_roles(element.tag, element.attributes)
        if element in wrappers:
            roles &= {CONTENT}
        if roles:
            features = features.union(f"for {role}" for role in roles)
            zone = (
                CONTENT if roles == {CONTENT} and zone != "furniture" else "furniture"
            )
        in_story |= element is story_root and element.parent is not None
        contexts[element] = _AncestorContext(
            features | {f"in {element.tag}"}, zone, in_story
        )
    return contexts


def _count_prose_by_container(
    blocks: list[Block], contexts: dict[Element, _AncestorContext]
) -> Counter:
    """Count the non-link characters in each container, excluding boilerplate blocks."""
    prose_chars = Counter()
    for text, element, link_chars, _ in blocks:
        if contexts[element].zone != "furniture":
            prose_chars[element.container] += len(text) - link_chars
    return prose_chars


def _find_headline(blocks: list[Block], elements: list[Element]) -> Block | None:
    """Return the last `<h1>` block, since an earlier one is often the site name.

    Falls back to the first non-boilerplate block of the container with the most prose.
    """
    if h1_blocks := [block for block in blocks if block.element.tag == "h1"]:
        return h1_blocks[-1]
    contexts = _build_ancestor_contexts(blocks, elements, None)
    prose_chars = _count_prose_by_container(blocks, contexts)
    candidates = (
        block for block in blocks if contexts[block.element].zone != "furniture"
    )
    return max(
        candidates, key=lambda block: prose_chars[block.element.container], default=None
    )


def describe(html: str) -> PageFeatures:
    blocks, elements = parse_leaf_blocks(html)
    headline = _find_headline(blocks, elements)
    contexts = _build_ancestor_contexts(blocks, elements, headline)
    prose_chars = _count_prose_by_container(blocks, contexts)
    tag_counts = Counter()
    for block in blocks:
        _, zone, in_story = contexts[block.element]
        tag_counts[block.element.tag] += zone == CONTENT or (
            in_story and zone != "furniture"
        )
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    has_content = any(contexts[block.element].zone == CONTENT for block in blocks)
    # A headline with prose in the same container locates the story much more reliably than a site name does.
    is_confident = (
        headline is not None
        and prose_chars[headline.element.container]
        > len(headline.text) + max_prose_chars // 4
    )
    features = []
    position = "before" if headline else "without"
    for block in blocks:
        text, element, link_chars, inline_attributes = block
        ancestor_features, zone, in_story = contexts[element]
        if inline_attributes and _infer_roles("", inline_attributes) - {CONTENT}:
            zone = "furniture"
        position = (
            "at" if block is headline else "after" if position == "at" else position
        )
        features.append(
            [
                *ancestor_features,
                f"{zone} zone",
                f"{zone} {element.tag}",
                f"{zone} {element.tag} {position} headline, in article {'in article' in ancestor_features}",
                f"{zone} story {in_story}, page has content {has_content}",
                f"{zone} length {len(text).bit_length() if len(text) < 256 else 'long'}",
                f"{zone} siblings {3 * prose_chars[element.container] // max_prose_chars}, sure {is_confident}",
                f"{zone} {element.tag} in story {in_story}, outnumbers p {tag_counts[element.tag] > tag_counts['p']}",
                f"{zone} {position} headline, sure {is_confident}, in story {in_story}",
                f"links {-(-3 * link_chars // len(text))}",
                (
                    "sentence"
                    if text[-1] in ".!?。"
                    else "copyright" if "©" in text else "phrase"
                ),
            ]
        )
    link_types = [
        0,
        *(
            _link_type(previous.element, current.element)
            for previous, current in zip(blocks, blocks[1:])
        ),
    ]
    return PageFeatures(
        [block.text for block in blocks], features, link_types[: len(blocks)]
    )
