"""Labelled synthetic pages for training the content model on common article layouts.

Corpus pages can be labelled only when their markup identifies the article. These pages cover the other layouts: class
names only, misleading names, no names at all, and tables. All their text is randomly generated.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "an ba de el fi go hu in ka lo me nu or pa ri se ti un va".split()
# Maps each page section to its semantic HTML tag and the class name used in non-semantic markup.
PAGE_SECTIONS = {
    "article": ("article", "post-content"),
    "column": ("main", "main"),
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "advert": (None, "ad"),
    "notice": (None, "cookie-notice"),
    "related": (None, "related"),
    "comments": (None, "comments"),
}
# Boilerplate keywords that can also be legitimate article topics.
SUBJECTS = "side legal social share related sponsor".split()


class _SyntheticPage:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.style = (
            "semantic",
            "classes",
            "bare",
            "semantic",
            "classes",
            "bare",
            "table",
        )[seed % 7]
        self.paragraph = "div" if self.chance.random() < 0.15 else "p"
        self.blocks: list[str] = []

    def words(self, min_words: int, max_words: int) -> str:
        count = self.chance.randint(min_words, max_words)
        return " ".join(
            "".join(self.chance.choices(SYLLABLES, k=3)) for _ in range(count)
        ).capitalize()

    def prose(self, max_sentences: int) -> str:
        return " ".join(
            self.words(2, 16) + "."
            for _ in range(self.chance.randint(1, max_sentences))
        )

    def maybe(self, markup: str, probability: float = 0.5) -> str:
        return markup if self.chance.random() < probability else ""

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.chance.randint(2, 6))]
        return self.chance.choice(
            [" | ".join(links), "<ul><li>" + "<li>".join(links) + "</ul>"]
        )

    def part(self, name: str, inner_html: str) -> str:
        tag, class_name = PAGE_SECTIONS[name]
        if tag and (self.style == "semantic" or name == "form"):
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style not in ("semantic", "classes"):
            class_name = "box"
        elif name not in ("article", "column") and self.chance.random() < 0.25:
            class_name += f"-{self.words(1, 1)}"
        return f'<div class="{class_name}">{inner_html}</div>'

    def unnamed_or(self, name: str, inner_html: str) -> str:
        """Render a page section, sometimes in a generic wrapper so that only its structure identifies it."""
        generic_html = self.either("<div>{}</div>", "<section>{}</section>").format(
            inner_html
        )
        return (
            generic_html if self.chance.random() < 0.4 else self.part(name, inner_html)
        )

    def chapter(self) -> str:
        """Render an article section whose id may be derived from its topic."""
        section_id = self.chance.choice(SUBJECTS) + self.maybe(
            f"-{self.words(1, 1)}", 0.7
        )
        tag = self.either("section", "div") if "-" in section_id else "section"
        inner_html = (
            self.block("h2", self.words(1, 5))
            + self.block("p", self.prose(5))
            + self.article_piece()
        )
        return f'<{tag} id="{self.maybe(section_id, 0.8)}">{inner_html}</{tag}>'

    def block(self, tag: str, text: str, link_text: str = "") -> str:
        self.blocks.append(f"{link_text} {text}".strip())
        return f'<{tag}><a href="/">{link_text}</a> {text}</{tag}>'

    def article_piece(self) -> str:
        draw = self.chance.random()
        if draw < 0.08:
            return self.block("h2", self.words(2, 7)) + self.block(
                self.paragraph, self.prose(6)
            )
        if draw < 0.14:
            return (
                "<ul>"
                + "".join(self.block("li", self.words(2, 14)) for _ in range(3))
                + "</ul>"
            )
        if draw < 0.17:
            return (
                "<table><tr>"
                + "".join(self.block("td", self.words(2, 4)) for _ in range(3))
                + "</table>"
            )
        if draw < 0.22:
            return "<blockquote>" + self.block("p", self.prose(2)) + "</blockquote>"
        if draw < 0.24:
            return f"<div>{self.link(2)} {self.link(2)}</div>"
        if draw < 0.28:
            return self.part(
                "advert",
                (
                    self.prose(2)
                    if self.style in ("semantic", "classes")
                    else self.link(9)
                ),
            )
        if draw < 0.31 and self.paragraph == "p":
            ad_html = f"{self.prose(2)} {self.link(3)}"
            return self.either(
                f"<div>{ad_html}</div>", f"<div>Advertisement<p>{ad_html}</p></div>"
            )
        if draw < 0.37:
            return self.chapter()
        if draw < 0.42 and self.style == "semantic":
            templates = (
                "<form><p>{}</p><input></form>",
                "<aside><p>{}</p></aside>",
                "<footer><p>{}</p></footer>",
            )
            return self.either(*templates).format(self.prose(2))
        text = self.words(2, 12) if draw < 0.48 else self.prose(7)
        return self.block(self.paragraph, text, self.maybe(self.words(1, 4), 0.2))

    def article(self) -> str:
        title = (
            self.block("h1", self.words(2, 9)) if self.chance.random() < 0.85 else ""
        )
        if self.style == "semantic" and self.chance.random() < 0.3:
            title = f"<header>{title}{self.block('p', self.prose(2)) if self.chance.random() < 0.5 else ''}</header>"
        body = self.block(self.paragraph, self.prose(7))
        for _ in range(self.chance.randint(0, 3)):
            fragments = "".join(
                self.article_piece() for _ in range(self.chance.randint(1, 4))
            )
            body += (
                f"<section>{fragments}</section>"
                if self.chance.random() < 0.15
                else fragments
            )
        return title + self.chance.choice([body, body, f"<div>{body}</div>"])

    def comments(self) -> str:
        templates = [
            "<div><b>{}</b><p>{}</p></div>",
            '<div><a href="/">{}</a><p>{}</p></div>',
            "<div><p>{}: {}</p></div>",
        ]
        template = self.chance.choice(templates)
        entries = (
            template.format(self.words(1, 2), self.prose(5))
            for _ in range(self.chance.randint(1, 6))
        )
        return self.unnamed_or(
            "comments", self.maybe(f"<h3>{self.words(1, 2)}</h3>") + "".join(entries)
        )

    def either(self, *options: str) -> str:
        return self.chance.choice(options)

    def markup(self) -> str:
        related = self.unnamed_or(
            "related", f"<h3>{self.words(1, 2)}</h3>{self.links(8)}"
        )
        extras = self.maybe(related) + self.maybe(self.comments())
        if self.style in ("semantic", "classes") and self.chance.random() < 0.5:
            copyright_html = self.maybe(
                self.either("<p>© {}</p>", "<div>© {}</div>").format(self.prose(2))
            )
            main_html = self.part(
                "article",
                self.maybe(self.links(2)) + self.article() + extras + copyright_html,
            )
        elif self.style != "semantic" and self.chance.random() < 0.3:
            main_html = self.article() + extras
        else:
            main_html = self.part("article", self.article()) + extras
        main_html = (
            self.maybe(
                self.part("advert", self.prose(3) + self.maybe(self.link(3))), 0.4
            )
            + main_html
        )
        sidebar = (
            f"<h3>{self.words(1, 3)}</h3>"
            + self.maybe(f"<p>{self.prose(3)}</p>")
            + self.links(5)
        )
        columns = [
            self.either(main_html, self.part("column", main_html)),
            self.maybe(self.part("sidebar", sidebar), 0.7),
        ]
        self.chance.shuffle(columns)
        layout = (
            "<table><tr><td>{}<td>{}</table>"
            if self.style == "table"
            else self.either("{}{}", "<div>{}{}</div>")
        )
        site_name = self.either(
            "<div>{}</div>", "<p>{}</p>", '<h1><a href="/">{}</a></h1>'
        ).format(self.words(1, 4))
        notice = self.part(
            "notice",
            f"<p>{self.prose(2)}</p>" + self.either("<button></button>", self.link(2)),
        )
        sections = [
            self.part(
                "header", self.maybe(site_name) + self.part("menu", self.links(2))
            ),
            layout.format(*columns),
            self.maybe(self.part("form", f"<p>{self.prose(1)}</p><input>"), 0.3),
            self.part(
                "footer",
                self.maybe("<p>")
                + self.maybe("© ")
                + self.prose(2)
                + self.maybe(self.links(2)),
            ),
        ]
        sections.insert(self.chance.choice([0, 1, 4]), self.maybe(notice))
        return "<html><body>" + "".join(sections)


def generate_synthetic_pages(count: int, first: int = 0) -> Iterator[tuple[str, str]]:
    """Yield deterministic (HTML, main text) pairs. One page in ten contains only the article."""
    for seed in range(first, first + count):
        page = _SyntheticPage(seed)
        markup = (
            page.maybe("<html><body>") + page.article()
            if seed % 10 == 9
            else page.markup()
        )
        yield markup, "\n\n".join(page.blocks)
