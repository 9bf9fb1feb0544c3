"""Extract features for each leaf block of a page from its ancestors, its text and its position among other blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from tillroll.llm.page_blocks import Block, extract_leaf_blocks

# Marks that identify a block as boilerplate, even when it is nested inside an article.
BOILERPLATE_MARKS = frozenset({"furniture", "form", "signposted", "notice"})

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Headings that introduce comment sections or links to other pages.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?:(?:\d+\ |no\ |readers?'?\ |user\ )?comments(?:\ ?\(\d+\))?
    |(?:\d+|one)\ (?:comments?|repl(?:y|ies)|responses?|thoughts?)(?:\ (?:on|to)\ ["“].*)?
    |(?:add|leave|post)\ (?:a|your)\ (?:comment|reply)
    |(?:more|popular|recent|related)\ (?:articles|links|posts|stories)
    |share\ this(?:\ \w+)?
    |you\ (?:may|might)\ also\ like)\W*""",
    re.IGNORECASE | re.VERBOSE,
)
# Typical prefixes of ads and notices, and the suffix of copyright lines.
_NOTICE_PATTERN = re.compile(
    r"""(?:advertisement|sponsored(?:\ content|\ links?)?)\ ?(?:[:|–—]|-\ |$)
    |(?:we|(?:our|this)\ (?:web\ ?)?site)\ uses?\ cookies
    |(?:sign\ up|subscribe)\ (?:for|to)\ our\ (?:\w+\ )?newsletter
    |.*all\ rights\ reserved\.?$""",
    re.IGNORECASE | re.VERBOSE,
)
# Maximum lengths in characters.
_LONGEST_NOTICE = 250
_LONGEST_BYLINE = 50
_LONGEST_TAGLINE = 100


def extract_marked_blocks(html: str) -> list[Block]:
    """Extract the leaf blocks of a page and add the marks that need page-level context."""
    blocks = _unmark_content_wrappers(extract_leaf_blocks(html))
    indices_by_mark = {
        "signposted": _find_boilerplate_sections(blocks),
        "card": _find_card_blocks(blocks),
        "notice": _find_notice_blocks(blocks),
    }
    for mark, indices in indices_by_mark.items():
        for i in indices:
            blocks[i] = _with_marks(blocks[i], blocks[i].place.marks | {mark})
    return blocks


def find_main_landmark(blocks: list[Block]) -> str | None:
    """Return the landmark ("article" or "main") that identifies the page's main content, or None.

    Teasers are often marked up as articles too, so the landmark must contain an h1 or more than a third of the
    non-boilerplate text.
    """
    candidates = [
        block
        for block in blocks
        if block.place.marks.isdisjoint({"furniture", "signposted", "card"})
    ]
    for mark in ("article", "main"):
        inside = [block for block in candidates if mark in block.place.marks]
        n_inside, n_chars = (
            sum(len(block.text) for block in group) for group in (inside, candidates)
        )
        if 3 * n_inside > n_chars or any(block.place.tag == "h1" for block in inside):
            return mark
    return None


def block_features(blocks: list[Block], landmark: str | None) -> list[list[str]]:
    """Return the feature names for each block.

    Pages with and without a ``landmark`` use different feature prefixes, because length and link density are strong
    signals without semantic markup and weak signals with it.
    """
    densest = _find_densest_container(blocks)
    features = []
    prefix = "marked" if landmark else "plain"
    for text, n_link_chars, place in blocks:
        names = [
            f"tag={place.tag}",
            f"parent={'div' if place.parent_tag in ('article', 'main') else place.parent_tag}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={min(-(-4 * n_link_chars // len(text)), 4)}",
            f"sentence={_is_sentence(text)}",
            f"densest={densest in place.containers}",
            *sorted(place.marks - {"article", "main", "link"}),
        ]
        if landmark:
            names.append(f"inside={landmark in place.marks}")
        if "©" in text:
            names.append("copyright")
        features.append([f"{prefix} {name}" for name in names])
    return features


def _unmark_content_wrappers(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marks of a form or layout element (e.g. "sidebar-right") that actually wraps the article.

    An element is treated as a wrapper if it contains an h1 while the non-boilerplate blocks have none, and it has
    more prose than those blocks.
    """
    content_blocks = [
        block for block in blocks if BOILERPLATE_MARKS.isdisjoint(block.place.marks)
    ]
    if any(block.place.tag == "h1" for block in content_blocks):
        return blocks
    by_enclosure = defaultdict(list)
    for block in blocks:
        by_enclosure[block.place.enclosure].append(block)
    h1_enclosures = {
        block.place.enclosure for block in blocks if block.place.tag == "h1"
    } - {None}
    n_prose, wrapper = max(
        ((_count_prose_chars(by_enclosure[node]), node) for node in h1_enclosures),
        default=(0, None),
    )
    if n_prose <= max(_count_prose_chars(content_blocks), _LONGEST_TAGLINE):
        return blocks
    return [
        (
            _with_marks(block, block.place.marks - BOILERPLATE_MARKS)
            if block.place.enclosure == wrapper
            else block
        )
        for block in blocks
    ]


def _find_boilerplate_sections(blocks: list[Block]) -> list[int]:
    """Return the indices of blocks in sections that start with a heading such as "3 comments".

    A section ends with its container or at the next heading of the same or a higher level.
    """
    sizes = _container_sizes(blocks)
    indices = []
    section = None
    for i, (text, _, place) in enumerate(blocks):
        parent = next(
            (ancestor for ancestor in place.containers if sizes[ancestor] > 1), None
        )
        if section:
            container, level = section
            is_next_heading = (
                parent == container and place.tag in _HEADINGS and place.tag <= level
            )
            if (
                container not in place.containers
                or is_next_heading
                or place.tag == "h1"
            ):
                section = None
        if (
            not section
            and place.tag in _HEADINGS
            and place.tag != "h1"
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
        ):
            section = parent, place.tag
        if section:
            indices.append(i)
    return indices


def _find_card_blocks(blocks: list[Block]) -> list[int]:
    """Return the indices of blocks in cards, such as reader comments.

    Cards are sibling containers with the same tag structure, each holding a byline and some prose.
    """
    sizes = _container_sizes(blocks)
    indices_by_ancestors = defaultdict(list)
    for i, block in enumerate(blocks):
        shared_ancestors = [
            container
            for container in _distinct_ancestors(block, sizes)
            if sizes[container] > 1
        ]
        indices_by_ancestors[tuple(shared_ancestors[:2])].append(i)
    cards_by_structure = defaultdict(list)
    for containers, indices in indices_by_ancestors.items():
        group = [blocks[i] for i in indices]
        tags = tuple(block.place.tag for block in group)
        if _is_byline(group[0]) != _is_byline(group[-1]) and _HEADINGS.isdisjoint(tags):
            cards_by_structure[containers[1:], tags].append(indices)
    return [
        i
        for cards in cards_by_structure.values()
        if len(cards) > 1
        for indices in cards
        for i in indices
    ]


def _find_notice_blocks(blocks: list[Block]) -> list[int]:
    """Return the indices of blocks in small containers that include a standard ad or notice phrase.

    The same phrase in the body of an article counts as content.
    """
    indices_by_container = defaultdict(list)
    notice_indices = []
    for i, block in enumerate(blocks):
        indices_by_container[block.place.containers[0]].append(i)
    for indices in indices_by_container.values():
        group = [blocks[i] for i in indices]
        if sum(len(block.text) for block in group) <= _LONGEST_NOTICE and all(
            block.place.tag != "h1" for block in group
        ):
            notice_indices += (
                indices
                if any(_NOTICE_PATTERN.match(block.text) for block in group)
                else []
            )
    return notice_indices


def _find_densest_container(blocks: list[Block]) -> int | None:
    """Return the container with the most non-link text within two levels. The headline's container scores double."""
    sizes, scores, h1_container = _container_sizes(blocks), Counter(), None
    for block in blocks:
        if block.place.marks.isdisjoint({"card", *BOILERPLATE_MARKS}):
            ancestors = _distinct_ancestors(block, sizes)
            for weight, container in zip((1.0, 0.6), ancestors, strict=False):
                scores[container] += weight * (len(block.text) - block.n_link_chars)
            if block.place.tag == "h1" and h1_container is None:
                h1_container = ancestors[0]
    return max(
        scores,
        key=lambda container: scores[container] * (1 + (container == h1_container)),
        default=None,
    )


def _container_sizes(blocks: list[Block]) -> Counter[int]:
    return Counter(
        container for block in blocks for container in block.place.containers
    )


def _distinct_ancestors(block: Block, sizes: Counter[int]) -> list[int]:
    """Return a block's containers, innermost first, keeping only the outermost of those with identical blocks."""
    return list(
        {sizes[container]: container for container in block.place.containers}.values()
    )


def _count_prose_chars(blocks: Iterable[Block]) -> int:
    return sum(
        len(text) - n_link_chars
        for text, n_link_chars, place in blocks
        if place.tag not in _HEADINGS
    )


def _is_sentence(text: str) -> bool:
    return text[-1] in ".!?。"


def _is_byline(block: Block) -> bool:
    return len(block.text) <= _LONGEST_BYLINE and not _is_sentence(block.text)


def _with_marks(block: Block, marks: frozenset[str]) -> Block:
    return block._replace(place=block.place._replace(marks=marks))
