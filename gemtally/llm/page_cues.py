"""Identify the type of page section an element represents from its tag, classes, id and role."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Common keywords in tags, classes, ids and roles, by section type. "frame" means site boilerplate.
CUE_WORDS = {
    "frame": (
        "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
        "breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form "
        "gdpr legal login menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
        "rail recommended related search share sharing side sidebar signup skip social sponsor sponsored subscribe "
        "toolbar topbar widget"
    ),
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "header": "head header masthead",
    "content": "article body content entry main post story text",
}
_CUE_KIND_BY_WORD = {
    word: kind for kind, words in CUE_WORDS.items() for word in words.split()
}

# Modifiers such as "category-legal" or "has-comments" describe an element's topic or contents, not its section type.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)(?:[-_]|(?=[A-Z]))\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Match a cue word with an optional position prefix and container suffix, as in "rightsidebar" or "adbox".
_COMPOUND_PATTERN = re.compile(
    rf"(?:bottom|left|main|page|reader|right|site|sub|top|user)?({'|'.join(_CUE_KIND_BY_WORD)})"
    r"(?:area|bar|block|box|buttons|container|links|list|section|slot|unit|wrap|wrapper)?"
)


class ElementCues(NamedTuple):
    """Flags for the section types that an element's markup matches."""

    frame: bool
    comments: bool
    header: bool
    content: bool

    @property
    def marks_off(self) -> bool:
        """Whether the element is marked as site boilerplate or reader comments."""
        return self.frame or self.comments


@lru_cache(maxsize=4_096)
def cues_of(tag: str, names: str) -> ElementCues:
    """Extract section cues from an element's tag and its class, id and role values."""
    matches = (
        _COMPOUND_PATTERN.fullmatch(word.lower())
        for word in (tag, *_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names)))
    )
    kinds = {_CUE_KIND_BY_WORD[match[1]] for match in matches if match}
    return ElementCues(*(kind in kinds for kind in ElementCues._fields))
