"""Synthetic pages in common layouts, labelled with their main text, for training when no reviewed pages are available.

Sections are marked with semantic tags, descriptive CSS classes or neither. Words are random and generated the same way
in every section, so a model can learn only from structure.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

# Maps each page section to its semantic tag and the CSS classes that sites use instead.
_PAGE_SECTIONS = {
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "main-nav"]),
    "masthead": ("header", ["header", "masthead", "site-header"]),
    "notice": ("dialog", ["cookie-notice", "alert", "consent banner"]),
    "advert": ("aside", ["ad", "sponsored-content", "promo"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts"]),
    "signup": ("form", ["newsletter", "search"]),
    "footer": ("footer", ["footer", "legal", "entry-footer"]),
    "article": ("article", ["post", "content", "story-body", "main"]),
    "heading": ("header", ["entry-header", "title"]),
}


def generate_starter_pages(num_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs for ``num_pages`` synthetic pages."""
    return (
        _PageGenerator(random.Random(f"{seed}/{index}")).page()
        for index in range(num_pages)
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        self._naming = rng.choice(["tags", "tags", "classes", "classes", "none"])
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        rng, has_hints = self._rng, self._naming != "none"
        site_name = (
            f"<h1>{self._words(2)}</h1><p>{self._words(6)}</p>" if has_hints else ""
        )
        header = [
            self._part("masthead", site_name + self._links()),
            self._part("menu", self._links()),
        ]
        header += [
            self._part("notice", self._paragraph(20)),
            self._part("advert", self._words(12)),
        ]
        teaser = (
            f"<article><h2><a href='/'>{self._words(4)}</a></h2>{self._paragraph(30)}</article>"
            * has_hints
        )
        boilerplate = [
            self._part(
                "sidebar",
                f"<h3>{self._words(2)}</h3>{self._links()}{self._some([teaser])}",
            )
        ]
        boilerplate += [
            self._comments(),
            f"<div>{self._words(8)}</div>",
            self._words(4),
        ]
        body = (
            self._article() if rng.random() < 0.92 or not has_hints else ""
        ) + self._some(boilerplate[:2])
        if self._main_text:
            body += self._some(boilerplate[2:] * (self._naming == "tags"))
        wrappers = [
            ("div", ""),
            ("div", "layout has-sidebar"),
            ("form", ""),
            ("section", ""),
        ]
        for tag, css_class in rng.sample(
            wrappers + [("main", "")] * (self._naming == "tags"), rng.randrange(3)
        ):
            body = f"<{tag} class='{css_class}'>{body}</{tag}>"
        for _ in range(rng.choice([0, 0, 0, 8])):
            body = f"<div>{body}{self._some([self._part('menu', '<a href=/>up</a>')])}</div>"
        legal_notice = self._words(15) + self._some([self._links()])
        footer = [
            self._part("signup", self._paragraph(8)),
            self._part("footer", legal_notice),
        ]
        return self._some(header) + body + self._some(footer), "\n".join(
            self._main_text
        )

    def _article(self) -> str:
        rng, has_hints = self._rng, self._naming != "none"
        title = f"<h1>{self._kept(8)}</h1>" if rng.random() < 0.9 else ""
        if title and rng.random() < 0.3:
            title = self._part("heading", title)
        blocks = [
            f"<p>{self._kept(150 if has_hints else 300, 1 if has_hints else 60)}</p>"
        ]
        blocks += [self._block() for _ in range(rng.choice([0, 1, 3, 6, 12]))]
        boilerplate = [
            self._part("advert", self._words(20)),
            self._part("sidebar", self._links()),
            self._comments(),
        ]
        boilerplate += [
            self._part("footer", self._paragraph(10)),
            self._part("signup", self._paragraph(10)),
        ]
        boilerplate += [self._part("masthead", self._paragraph(6))]
        for section in boilerplate if has_hints else boilerplate[1:2]:
            if rng.random() < 0.2:
                blocks.insert(rng.randint(1, len(blocks)), section)
        body = "".join(blocks)
        if has_hints and rng.random() < 0.3:
            body = f"<div class='{rng.choice(['entry-content', ''])}'>{body}</div>"
        return (
            title + self._part("article", body)
            if rng.random() < 0.15
            else self._part("article", title + body)
        )

    def _block(self) -> str:
        add_main_text = self._kept
        block_type = self._rng.randrange(12 if self._naming == "tags" else 11)
        match block_type:
            case 0:
                return f"<h2>{add_main_text(5)}</h2>"
            case 1:
                return f"<ul><li>{add_main_text(12)}<li>{add_main_text(3)}</ul>"
            case 2:
                return (
                    f"<table><tr><td>{add_main_text(2)}<td>{add_main_text(4)}</table>"
                )
            case 3:
                return f"<blockquote><p>{add_main_text(30)}</p></blockquote>"
            case 4:
                return f"<p><a href='/'>{add_main_text(6)}</a></p>"
            case 5:
                return f"<section><h3>{add_main_text(4)}</h3><div>{add_main_text(40)}</div></section>"
            case 6:
                return f"<div></div>{add_main_text(30)}<hr>"
            case 11:
                return f"<ol><li><a href='/'>{add_main_text(6)}</a></ol>"
        return f"<p>{add_main_text(120)}</p>"

    def _comments(self) -> str:
        has_hints = self._naming != "none"
        tag = "article" if self._naming == "tags" else "div"
        comments = [
            f"<a href='/'>{self._words(1)}</a>{self._paragraph(150 if has_hints else 40)}"
            for _ in range(6)
        ]
        comments_html = "".join(
            f"<{tag}>{comment}</{tag}>"
            for comment in comments[: self._rng.randint(1, 6)]
        )
        return f"<section id='{'comments' * has_hints}'><h3>{self._words(2)}</h3>{comments_html}</section>"

    def _part(self, section: str, inner_html: str) -> str:
        tag, css_classes = _PAGE_SECTIONS[section]
        if self._naming == "tags" and (
            section == "article" or self._rng.random() < 0.7
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        return f"<div class='{self._rng.choice(css_classes) * (self._naming != 'none')}'>{inner_html}</div>"

    def _links(self) -> str:
        links = [
            f"<a href='/'>{self._words(4)}</a>" for _ in range(self._rng.randint(2, 5))
        ]
        return self._rng.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _some(self, fragments: list[str]) -> str:
        return "".join(fragment for fragment in fragments if self._rng.random() < 0.55)

    def _paragraph(self, max_words: int) -> str:
        return f"<p>{self._words(max_words)}</p>"

    def _kept(self, max_words: int, min_words: int = 1) -> str:
        self._main_text.append(self._words(max_words, min_words))
        return self._main_text[-1]

    def _words(self, max_words: int, min_words: int = 1) -> str:
        word = "".join(
            self._rng.choices(string.ascii_lowercase, k=self._rng.randint(4, 7))
        )
        return " ".join([word] * self._rng.randint(min_words, max_words)) + "." * (
            max_words > 9 and self._rng.random() < 0.8
        )
