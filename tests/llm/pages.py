"""Synthetic web pages generated at random from common page sections."""

from __future__ import annotations

import random

from tests.llm.corpus import prose

# How page sections are marked up: with semantic elements, with class names, or with neither.
MARKUP_STYLES = ("elements", "names", "nothing")
# HTML tag and class name for each section type.
SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-bar"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "advert": ("aside", "ad"),
    "related": ("aside", "related"),
    "comments": ("section", "comments"),
    "comment": ("article", "comment"),
    "footer": ("footer", "footer"),
}


class Page:
    """A randomly generated page with its ``html`` and the expected article ``text``."""

    def __init__(self, seed: int, style: str):
        self._rng = random.Random(seed)
        self._style = style
        self._texts = []
        columns = [
            self._article()
            + self._maybe(self._related())
            + self._maybe(self._comments())
        ]
        columns.insert(self._rng.randrange(2), self._maybe(self._sidebar()))
        content = self._rng.choice(
            [
                "".join(columns),
                f"<div>{''.join(columns)}</div>",
                f"<div><div>{'</div><div>'.join(columns)}</div></div>",
                f"<table><tr><td>{'<td>'.join(columns)}</table>",
            ]
        )
        sections = [
            self._header(),
            self._maybe(self._advert()),
            content,
            self._footer(),
        ]
        sections.insert(self._rng.choice([0, 1, 4]), self._maybe(self._notice()))
        self.html = f"<html><head><title>Title</title></head><body>{''.join(sections)}</body></html>"
        self.text = " ".join(self._texts)

    def _words(self, min_words: int, max_words: int) -> str:
        return prose(self._rng.getrandbits(32), self._rng.randint(min_words, max_words))

    def _kept(self, min_words: int, max_words: int) -> str:
        self._texts.append(self._words(min_words, max_words))
        return self._texts[-1]

    def _maybe(self, html: str) -> str:
        return self._rng.choice([html, html, ""])

    def _part(self, section_type: str, html: str) -> str:
        tag, class_name = SECTION_MARKUP[section_type]
        if self._style == "elements":
            return f"<{tag}>{html}</{tag}>"
        class_name = (
            class_name if self._style == "names" else f"x{self._rng.getrandbits(12)}"
        )
        return f'<div class="{class_name}">{html}</div>'

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        items = (
            f"<li>{self._link(max_words)}</li>" for _ in range(self._rng.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _article(self) -> str:
        heading_tag = self._rng.choice(["h1", "h1", "h2"])
        headline = f"<{heading_tag}>{self._kept(3, 9)}</{heading_tag}>"
        tag = self._rng.choice(["p", "p", "div"])
        body = f"<{tag}>{self._kept(15, 90)}</{tag}>"
        for _ in range(self._rng.choice([0, 1, 2, 4, 8])):
            body += f"{self._insert()}<{tag}>{self._kept(5, 90)}</{tag}>"
        return self._part(
            "article", headline + self._rng.choice([body, f"<div>{body}</div>"])
        )

    def _insert(self) -> str:
        add_text = self._kept
        block_builders = [
            lambda: "",
            lambda: f"<h3>{add_text(1, 5)}</h3>",
            lambda: f"<p>{add_text(1, 6)}</p>",
            lambda: f'<p>{add_text(8, 30)} <a href="/">{add_text(1, 3)}</a> {add_text(4, 30)}</p>',
            lambda: f"<ul><li>{add_text(2, 20)}<li>{add_text(2, 20)}<li>{add_text(2, 20)}</ul>",
            lambda: f"<blockquote><p>{add_text(10, 60)}</p><p>{add_text(10, 60)}</p></blockquote>",
            lambda: f"<table><tr><td>{add_text(1, 2)}<td>{add_text(1, 2)}<tr><td>{add_text(1, 2)}</table>",
            lambda: self._part("advert", self._link(8)),
            self._advert,
            self._related,
        ]
        return self._rng.choice(block_builders)()

    def _header(self) -> str:
        tag = self._rng.choice(["h1", "div"])
        site_name = self._rng.choice([self._link(), "The Site"])
        tagline = self._maybe(f"<p>{self._words(3, 10)}</p>")
        return self._part(
            "header", f"<{tag}>{site_name}</{tag}>{tagline}"
        ) + self._part("menu", self._links())

    def _notice(self) -> str:
        accept_control = self._rng.choice(["<button>OK</button>", self._link(), ""])
        return self._part("notice", f"<p>{self._words(15, 50)}</p>{accept_control}")

    def _advert(self) -> str:
        label = self._rng.choice(["Advertisement", "Sponsored", "Anzeige"])
        return self._part(
            "advert", f"<div>{label}</div><p>{self._words(4, 14)} {self._link()}</p>"
        )

    def _related(self) -> str:
        return self._part("related", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}")

    def _sidebar(self) -> str:
        paragraphs = "".join(
            f"<p>{self._words(15, 60)}</p>" for _ in range(self._rng.randint(1, 2))
        )
        heading = f"<h3>{self._words(1, 2)}</h3>"
        return self._part("sidebar", heading + paragraphs + self._maybe(self._links()))

    def _comments(self) -> str:
        author = self._rng.choice(
            ["<div>Sam</div>", '<p><a href="/">Sam</a> on 3 May:</p>']
        )
        reply_link = self._maybe('<a href="/">Reply</a>')
        thread = "".join(
            self._part("comment", f"{author}<p>{self._words(5, 80)}</p>{reply_link}")
            for _ in range(self._rng.choice([1, 2, 5, 12]))
        )
        heading = self._rng.choice(
            ["<h3>Comments</h3>", f"<h3>{self._words(1, 3)}</h3>", ""]
        )
        return self._part("comments", heading + thread)

    def _footer(self) -> str:
        legal_text = self._maybe("&copy; 2024 ") + self._words(3, 50)
        return self._part("footer", f"{self._maybe(self._links())}<p>{legal_text}</p>")
