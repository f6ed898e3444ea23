"""Markup and layout heuristics that estimate each block's log-odds of being content."""

from collections import Counter
from collections.abc import Iterator

from sheafline.llm.html_extraction.blocks import Block, Element

BOILERPLATE_LOG_ODDS = -12.0
IN_ARTICLE_LOG_ODDS = 4.5
OUTSIDE_ARTICLE_LOG_ODDS = -4.5
_HEADLINE_LOG_ODDS = 6.0
_IN_DENSEST_LOG_ODDS = 2.5
_OUTSIDE_DENSEST_LOG_ODDS = -2.5
_NEAR_ARTICLE_LOG_ODDS = -1.0
_MOSTLY_LINKS_LOG_ODDS = -3.5

# Text shorter than this next to an ``h1`` may just be the site's tagline.
_MIN_ARTICLE_CHARS = 200

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar trending widget""".split()
)
_HEADER = frozenset(["header"])

# Class, id or role tokens that indicate the article.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())


def compute_markup_log_odds(
    elements: list[Element], blocks: list[Block]
) -> list[float]:
    """Score each block by whether it is boilerplate, the headline, or in the article container."""
    boilerplate = _find_boilerplate(elements, blocks)
    candidate_blocks = [block for block in blocks if block.holder not in boilerplate]
    if not candidate_blocks:
        return [BOILERPLATE_LOG_ODDS] * len(blocks)
    headline = next(
        (block for block in candidate_blocks if block.element.tag == "h1"), None
    )
    container, is_explicit = _find_article_container(candidate_blocks, headline)
    container_elements, main_elements = _with_descendants(elements, {container}), set()
    if container.tag != "article":
        main_elements = _with_descendants(
            elements,
            {e for e in _iter_self_and_ancestors(container) if e.tag == "main"},
        )

    def score_block(block: Block) -> float:
        if block.holder in boilerplate:
            return BOILERPLATE_LOG_ODDS
        if block is headline:
            return _HEADLINE_LOG_ODDS
        link_penalty = _MOSTLY_LINKS_LOG_ODDS * (block.link_share > 0.75)
        if block.element in container_elements:
            return link_penalty + (
                IN_ARTICLE_LOG_ODDS if is_explicit else _IN_DENSEST_LOG_ODDS
            )
        if block.element in main_elements:
            return link_penalty + _NEAR_ARTICLE_LOG_ODDS
        return link_penalty + (
            OUTSIDE_ARTICLE_LOG_ODDS if is_explicit else _OUTSIDE_DENSEST_LOG_ODDS
        )

    return list(map(score_block, blocks))


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements inside menus, ads, comments and similar boilerplate.

    Excludes an article's own header and page-level wrappers, such as the form that some
    frameworks put around the whole page.
    """
    wrappers = _find_page_wrappers(elements, blocks)
    boilerplate, article_elements = set(), set()
    for element in elements:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element.names or element.tag in _BOILERPLATE_TAGS:
            markers = (
                element.names & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS
            )
            if element in article_elements or element.names & {
                "article",
                "entry",
                "post",
            }:
                markers -= _HEADER
            if (
                markers
                and element not in wrappers
                and element.tag not in ("html", "body")
            ):
                boilerplate.add(element)
    return boilerplate


def _find_page_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements that contain ``main``, or both an ``h1`` and most of the non-link text."""
    char_counts = dict.fromkeys(elements, 0.0)
    for block in blocks:
        char_counts[block.element] += _count_non_link_chars(block) * (
            block.element.tag != "h1"
        )
    main_ancestors, h1_ancestors = set(), set()
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "main" or element in main_ancestors:
            main_ancestors |= {element, element.parent}
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors |= {element, element.parent}
    threshold = char_counts[elements[0]] / 2
    return main_ancestors | {
        e for e in h1_ancestors if char_counts[e] > threshold and e.tag != "header"
    }


def _find_article_container(
    candidate_blocks: list[Block], headline: Block | None
) -> tuple[Element, bool]:
    """Return the article container and whether the markup explicitly identifies it.

    A block's non-link text counts fully for its parent and half for its grandparent. Enough text
    in the headline's siblings overrides any amount elsewhere, such as a long comment thread.
    """
    scores, headline_sibling_chars = Counter(), 0.0
    for block in candidate_blocks:
        parent = block.element.parent or block.element
        scores[parent] += _count_non_link_chars(block)
        scores[parent.parent or parent] += _count_non_link_chars(block) / 2
        if (
            headline is not None
            and block is not headline
            and parent is headline.element.parent
        ):
            headline_sibling_chars += _count_non_link_chars(block)
    for element in _iter_self_and_ancestors(headline and headline.element):
        if element.tag == "article":
            return element, True
    if headline_sibling_chars >= _MIN_ARTICLE_CHARS:
        densest = headline.element.parent
    else:
        densest = max(
            scores,
            key=lambda element: scores[element]
            * (1 + 2 * _has_article_markup(element)),
        )
    explicit_containers = list(
        filter(_has_article_markup, _iter_self_and_ancestors(densest))
    )
    articles = [element for element in explicit_containers if element.tag == "article"]
    return (articles or explicit_containers or [densest])[0], bool(explicit_containers)


def _has_article_markup(element: Element) -> bool:
    if element.tag in ("html", "body"):
        return False
    return element.tag in ("article", "main") or not element.names.isdisjoint(
        _ARTICLE_NAMES
    )


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected
