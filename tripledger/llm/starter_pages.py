"""Synthetic labelled pages for bootstrapping a content model when no hand-labelled data is available.

Filler text is placed in common site layouts: semantic elements, containers with descriptive class names, generic
containers, and tables. The model uses markup and text lengths rather than words, so it generalises to real pages
in any language. Hand-labelled pages can supplement or replace this dataset.
"""

import random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.dom import HINT_WORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "footer": "footer",
    "menu": "nav",
    "sidebar": "aside",
}
_BLOCK_WEIGHTS = {
    "p": 12,
    "h2": 2,
    "div": 1,
    "pre": 1,
    "list": 1,
    "quote": 1,
    "table": 1,
    "inset": 2,
}
_INSETS = ("advert", "advert", "sidebar", "menu", "notice", "form")


class LabelledPage(NamedTuple):
    """A page's HTML and its main text, with blocks separated by blank lines."""

    html: str
    text: str


def generate_starter_pages(spark: SparkSession, count: int = 800) -> DataFrame:
    """Generate a deterministic DataFrame of ``count`` synthetic pages with ``html`` and ``text`` columns."""
    pages = [generate_page(seed)._asdict() for seed in range(count)]
    return spark.createDataFrame(
        pa.Table.from_pylist(pages), "html string, text string"
    )


def generate_page(seed: int) -> LabelledPage:
    """Generate a labelled page deterministically from ``seed``."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int):
        self._draw = random.Random(seed)
        self._style = self._draw.choice(["semantic", "named", "plain"])
        self._named = (
            self._style == "named" or self._style == "semantic" and self._maybe(0.7)
        )
        self._paragraph = self._draw.choice(["p"] * 10 + ["div", "div", ""])
        self._main_text: list[str] = []

    def page(self) -> LabelledPage:
        if self._maybe(0.02):
            return LabelledPage(*[self._words(1, 150)] * 2)
        top = self._some(header=0.7, menu=0.7, notice=0.3, advert=0.3)
        main_column = self._article() + self._some(
            extras=0.2, comments=0.4, form=0.2, advert=0.2
        )
        sidebar = self._some(sidebar=0.5, advert=0.2)
        if self._style == "semantic" and self._maybe(0.4):
            main_column = f"<main>{main_column}</main>"
        elif self._maybe(0.3):
            main_column = self._box("content", main_column, element=False)
        middle = self._draw.sample([main_column, sidebar], 2)
        if self._maybe(0.1):
            middle = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in middle),
                "</tr></table>",
            ]
        body = top + self._wrapped("".join(middle)) + self._some(footer=0.9, notice=0.2)
        body = f"<form>{body}</form>" if self._maybe(0.05) else self._wrapped(body)
        return LabelledPage(
            f"<html><body>{body}</body></html>", "\n\n".join(self._main_text)
        )

    def _article(self) -> str:
        if self._named and self._maybe(0.06):
            return self._box("content", "") * self._maybe(0.5)
        title = (
            self._block(self._draw.choice(["h1"] * 5 + ["h2"]), 1, 12)
            if self._maybe(0.9)
            else ""
        )
        if title and self._style != "plain" and self._maybe(0.25):
            title = self._box("header", title + self._some(extras=0.5 * self._named))
        sections = [self._passage() for _ in range(self._draw.choice([1, 1, 1, 2, 3]))]
        if len(sections) > 1 and self._maybe(0.6):
            tag = "section" if self._style == "semantic" else "div"
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = (
            self._box("content", "".join(sections), element=False)
            if self._maybe(0.3)
            else "".join(sections)
        )
        # Without a class name, trailing boilerplate would be indistinguishable from another paragraph.
        body += self._some(
            extras=0.2 * self._named, footer=0.1 * self._named, comments=0.2, form=0.1
        )
        omit_container = self._paragraph == "p" and self._maybe(0.08)
        return title + body if omit_container else self._box("content", title + body)

    def _passage(self) -> str:
        blocks = [self._block(self._paragraph, 1 if self._named else 30, 100)]
        for kind in self._draw.choices(
            list(_BLOCK_WEIGHTS), _BLOCK_WEIGHTS.values(), k=self._draw.randint(0, 5)
        ):
            if kind == "list":
                blocks.append(
                    f"<ul>{''.join(self._block('li', 1, 20) for _ in range(3))}</ul>"
                )
            elif kind == "quote":
                blocks.append(f"<blockquote>{self._block('p', 3, 60)}</blockquote>")
            elif kind == "table":
                blocks.append(
                    f"<table><tr>{''.join(self._block('td', 1, 8) for _ in range(3))}</tr></table>"
                )
            elif kind == "inset":
                blocks.append(
                    self._boilerplate(
                        self._draw.choice(_INSETS) if self._named else "menu"
                    )
                )
            else:
                blocks.append(
                    self._block(
                        self._paragraph if kind == "p" else kind,
                        1,
                        10 if kind == "h2" else 150,
                    )
                )
        return "".join(blocks)

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self._main_text.append(" ".join(words))
        if len(words) > 2 and self._maybe(0.2):
            n_link_words = self._draw.randint(1, min(6, len(words) // 2))
            words[:n_link_words] = [f'<a href="/">{" ".join(words[:n_link_words])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<hr>"

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._boilerplate(role)
            for role, prob in probabilities.items()
            if self._maybe(prob)
        )

    def _boilerplate(self, role: str) -> str:
        max_words = 100 if self._named else 60
        heading = f"<h3>{self._words(1, 4)}</h3>" * self._maybe(0.4)
        if role == "form":
            return f"<form>{heading}<p>{self._words(3, 25)}</p><input></form>"
        if role == "comments":
            comment_role = self._draw.choice([role, "", "content"])
            author = self._draw.choice(
                ["<div>{}</div>", "<b>{}</b>", '<a href="/">{}</a>']
            ).format(self._words(1, 3))
            comment = self._box(comment_role, f"{author}<p>{self._words(3, max_words)}")
            return self._box(
                role,
                heading + comment * self._draw.choice([1, 1, 2, 3, 4, max_words // 4]),
            )
        if role == "header" and self._maybe(0.3):
            heading = self._draw.choice(
                ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>"]
            ).format(self._words(1, 3))
        prose = self._draw.choice(["{}", "<p>{}</p>"]).format(self._words(2, max_words))
        links = self._links()
        variants = (
            [links]
            if role == "menu"
            else [prose, prose, heading + prose, heading + links, prose + links]
        )
        return self._box(role, self._draw.choice(variants))

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 8)}</a>'
            for _ in range(self._draw.randint(1, 5))
        ]
        return (
            " | ".join(links)
            if self._maybe(0.4)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def _box(self, role: str, inner_html: str, element: bool = True) -> str:
        if self._style == "semantic" and element and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        if not (self._named and role):
            return f"<div>{inner_html}</div>"
        prefix = "post-" * self._maybe(0.15)
        tag = (
            "p"
            if role != "content" and "<" not in inner_html and self._maybe(0.3)
            else "div"
        )
        return f'<{tag} class="{prefix}{self._draw.choice(HINT_WORDS[role].split())}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        class_name = self._draw.choice(
            [None, None, None, None, "page", "page", "row", "has-sidebar"]
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if class_name
            else inner_html
        )

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a log-uniformly distributed word count."""
        count = round(min_words * (max_words / min_words) ** self._draw.random())
        return " ".join(f"{self._draw.getrandbits(20):05x}" for _ in range(count))

    def _maybe(self, probability: float) -> bool:
        return self._draw.random() < probability
