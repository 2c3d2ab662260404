"""Classify a page's elements as article content or boilerplate from their markup.

Entropy-based detection needs several pages from a site, and it misses reader comments, which vary
from page to page just as the article does. Elements whose markup declares them to be something
other than the article are therefore treated as noise.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from enum import Enum

from saldo.llm.page_tree import TEXT_BLOCK_TAGS, Block, Element

_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate around an article.
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related share sharing sidebar social sponsor subscribe toolbar widget".split()
)
# Elements that may wrap a whole page, such as a form or <div class="layout sidebar-left">.
_WRAPPER_TAGS = frozenset({"div", "form", "section", "table"})
# Modifier classes such as "has-sidebar" and "tag-social" don't identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Role(Enum):
    """Whether the markup declares an element as noise or article. Children inherit the role."""

    UNDECLARED = 0
    NOISE = 1
    ARTICLE = 2


def assign_roles(elements: Sequence[Element], blocks: Sequence[Block]) -> list[Role]:
    """Return the role of each element.

    The main content is a ``main`` element or an article containing the page title. Its ancestors
    are never noise, regardless of their tags or attributes. Other elements outside it are noise
    unless they contain the title. If no main content is declared, a wrapper that contains the title
    and most of the paragraph text is not noise.
    """
    has_title = [element.tag == "h1" for element in elements]
    has_main = [_is_main(element) for element in elements]
    paragraph_chars = [0] * len(elements)
    for block in blocks:
        if elements[block.element].tag == "p":
            paragraph_chars[block.element] += len(block.text)
    for i in reversed(range(1, len(elements))):
        has_main[i] |= has_title[i] and elements[i].tag == "article"
        has_title[elements[i].parent] |= has_title[i]
        has_main[elements[i].parent] |= has_main[i]
        paragraph_chars[elements[i].parent] += paragraph_chars[i]

    def wraps_content(i: int) -> bool:
        if has_main[0]:
            return has_main[i]
        return (
            elements[i].tag in _WRAPPER_TAGS
            and has_title[i]
            and 2 * paragraph_chars[i] > paragraph_chars[0]
        )

    roles = [Role.UNDECLARED]
    for i, element in enumerate(elements[1:], 1):
        role = roles[element.parent]
        is_article_header = role is Role.ARTICLE and has_title[i]
        is_outside_main = (
            has_main[0]
            and role is Role.UNDECLARED
            and not (has_main[i] or has_title[i])
        )
        if role is not Role.NOISE:
            if is_outside_main or (
                _has_boilerplate_attributes(element)
                and not (wraps_content(i) or is_article_header)
            ):
                role = Role.NOISE
            elif element.tag == "article" or _is_main(element):
                role = Role.ARTICLE
        roles.append(role)
    return roles


def is_inline_noise(attributes: dict[str, str]) -> bool:
    """Return whether a span is hidden or an advert.

    Other boilerplate keywords, such as "comment", are ignored as they have other meanings inline.
    """
    return _is_hidden(attributes) or not _AD_KEYWORDS.isdisjoint(
        _extract_attribute_words(attributes, "class")
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _has_boilerplate_attributes(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS or element.tag in _NON_TEXT_TAGS:
        return True
    if "-" in element.tag and not _BOILERPLATE_KEYWORDS.isdisjoint(
        element.tag.split("-")
    ):
        return True
    if not (attributes := element.attributes):
        return False
    # Ignore ids on text blocks, since a heading's id is usually generated from its text.
    attribute_names = (
        ("class", "role") if element.tag in TEXT_BLOCK_TAGS else ("class", "role", "id")
    )
    return _is_hidden(attributes) or not _BOILERPLATE_KEYWORDS.isdisjoint(
        _extract_attribute_words(attributes, *attribute_names)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _extract_attribute_words(
    attributes: dict[str, str], *attribute_names: str
) -> list[str]:
    joined_values = " ".join(attributes.get(name, "") for name in attribute_names)
    return _WORD.findall(_MODIFIER_CLASS.sub("", joined_values))
