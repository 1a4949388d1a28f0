"""Synthetic annotated pages in common layouts, for training an extractor when no hand-labelled pages are available.

The layouts mix semantic elements with containers that may or may not have a class or id. The text is filler: the
extractor uses only structure and length features, which makes it language-independent.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.dom import ATTRIBUTE_TOKENS, LABEL_ATTRIBUTE

LAYOUT_PAGES = 800

_MAIN = f" {LABEL_ATTRIBUTE}=1"
_NOT_MAIN = f" {LABEL_ATTRIBUTE}=0"


def generate_annotated_layouts(
    spark: SparkSession, n_pages: int = LAYOUT_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of annotated ``html`` pages, deterministic for a given seed range."""

    def build_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [generate_page(seed) for seed in seeds.to_pylist()], pa.string()
        )

    return spark.range(first_seed, first_seed + n_pages).select(
        F.arrow_udf(build_pages, "string")("id").alias("html")
    )


def generate_page(seed: int) -> str:
    """Generate one annotated HTML page."""
    return _PageGenerator(seed).page()


class _PageGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.semantic, self.named = self.choice(
            [(1, 1), (1, 1), (0.7, 1), (0.5, 0.8), (0, 1), (0, 1), (1, 0), (0, 0)]
        )
        self.paragraph_words = self.choice(
            [3, 12, 40, 40, 90] if self.semantic + self.named >= 1.5 else [25, 40, 90]
        )

    def page(self) -> str:
        column = [
            self.maybe(0.2, self.insert()),
            self.article(),
            self.maybe(0.3, self.teasers()),
        ]
        column = "".join([*column, self.maybe(0.4, self.comments())])
        if self.random() < 0.5:
            column = self.box("main", "content main container", column)
        middle = "".join(self.sample([column, self.maybe(0.6, self.sidebar())], 2))
        if self.random() < 0.4:
            middle = self.box(
                "", "row layout wrapper with-sidebar site-content", middle
            )
        top = [
            self.maybe(0.3, self.insert()),
            self.maybe(0.6, self.header()),
            self.maybe(0.6, self.menu()),
        ]
        bottom = [self.maybe(0.3, self.insert()), self.maybe(0.85, self.footer())]
        body = "".join([*top, self.maybe(0.4, self.insert()), middle, *bottom])
        if self.random() < 0.08:
            body = self.choice(
                [
                    self.article(),
                    self.paragraphs(_MAIN),
                    f"<span{_MAIN}>{self.words(20)}</span>",
                ]
            )
        for _ in range(self.choice([0, 0, 0, 1, 1, 2, 6])):
            body = self.box(
                self.choice(["", "", "", "form"]), "page site container", body
            )
        return f"<html><head><title>{self.words(6)}</title></head><body>{body}</body></html>"

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random() < probability else ""

    def words(self, typical_words: float) -> str:
        n_words = 1 + int(typical_words * self.lognormvariate(-0.3, 0.9))
        return " ".join(
            self.choices(["a", "of", "and", "text", "filler", "sentence"], k=n_words)
        )

    def link(self, typical_words: float) -> str:
        return f'<a href="/">{self.words(typical_words)}</a>'

    def box(self, tag: str, attr_values: str, inner: str, label: str = "") -> str:
        """Wrap ``inner`` in a container whose role is indicated by a semantic tag, a class or id, both or neither."""
        is_semantic = bool(tag) and self.random() < self.semantic
        attr = f' {self.choice(["class", "id"])}="{self.choice(attr_values.split())}"'
        tag = tag if is_semantic else self.choice(["div", "div", "section"])
        return f"<{tag}{self.maybe(self.named * (0.3 if is_semantic else 1), attr)}{label}>{inner}</{tag}>"

    def paragraph(self, label: str = "") -> str:
        inner = self.words(self.paragraph_words) + self.maybe(
            0.25, f" {self.link(3)} {self.words(6)}"
        )
        return f"<p{label}>{inner}{self.maybe(0.1, '<br>' + self.words(10))}</p>"

    def paragraphs(self, label: str = "") -> str:
        return "".join(self.paragraph(label) for _ in range(self.randint(1, 4)))

    def article_part(self) -> str:
        rows = range(self.randint(2, 4))
        variants = [
            f"<h2>{self.words(4)}</h2>",
            f"<ul>{''.join(f'<li>{self.words(6)}</li>' for _ in rows)}</ul>",
            f"<table>{''.join(f'<tr><td>{self.words(1)}</td><td>{self.words(2)}</td></tr>' for _ in rows)}</table>",
            f"<blockquote>{self.paragraph()}</blockquote>",
            f"<figure><img src=a><figcaption>{self.words(7)}</figcaption></figure>",
            f"<section><h2>{self.words(4)}</h2>{self.paragraphs()}</section>",
            f"<div>{self.words(self.paragraph_words)}</div>",
            f"<p>{self.link(5)}</p>",
            self.words(self.paragraph_words),
            self.insert(_NOT_MAIN),
            self.insert(_NOT_MAIN),
        ]
        return self.choice(variants)

    def article(self) -> str:
        n_parts = self.choice([1, 2, 3, 5, 8, 12, 30])
        variant_prob = self.choice([0, 0.2, 0.5])
        parts = (
            (
                self.article_part()
                if i and self.random() < variant_prob
                else self.paragraph()
            )
            for i in range(n_parts)
        )
        body = "".join(parts)
        if self.random() < 0.3:
            body = self.box("", "entry-content post-body article-text", body)
        level = self.choice("11112")
        title = f"<h{level}>{self.words(7)}</h{level}>"
        if self.random() < 0.2:
            title = self.box("header", "entry-header post-title", title)
        footer = self.maybe(0.15 * self.named, self.comments(_NOT_MAIN))
        footer += self.maybe(
            0.15 * self.semantic, f"<footer{_NOT_MAIN}>{self.words(8)}</footer>"
        )
        inner = self.maybe(0.9, title) + body + footer
        return self.box(
            self.choice(["article", "article", "main"]),
            ATTRIBUTE_TOKENS["content"],
            inner,
            _MAIN,
        )

    def links(self, typical_words: float) -> str:
        links = [self.link(typical_words) for _ in range(self.randint(2, 7))]
        return self.choice(
            [" | ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>"]
        )

    def menu(self) -> str:
        return self.box(
            "nav", "nav menu navbar main-menu navigation breadcrumbs", self.links(1)
        )

    def header(self) -> str:
        site_name = self.choice(
            [f"<h1>{self.words(2)}</h1>", f"<div>{self.link(2)}</div>", self.words(4)]
        )
        inner = (
            site_name
            + self.maybe(0.4, f"<p>{self.words(8)}</p>")
            + self.maybe(0.6, self.menu())
        )
        return self.box("header", "header masthead site-header topbar", inner)

    def footer(self) -> str:
        inner = self.choice([self.words(14), f"<p>{self.words(14)}</p>"]) + self.maybe(
            0.5, self.links(2)
        )
        return self.box("footer", "footer site-footer bottom copyright", inner)

    def sidebar(self) -> str:
        inner = self.maybe(0.6, f"<h3>{self.words(2)}</h3>") + self.maybe(
            0.3, self.teasers()
        )
        inner += (
            self.paragraphs()
            if self.random() < 0.4 * max(self.semantic, self.named)
            else self.links(4)
        )
        return self.box("aside", "sidebar side rail widget sidebar-content", inner)

    def teasers(self) -> str:
        teasers = (
            f"<h3>{self.link(6)}</h3><p>{self.words(12)}</p>"
            for _ in range(self.randint(1, 3))
        )
        inner = "".join(self.box("article", "item", teaser) for teaser in teasers)
        return self.box("aside", "related recommended related-posts", inner)

    def comments(self, label: str = "") -> str:
        comments = []
        for _ in range(self.randint(1, 5)):
            comment = (
                self.maybe(0.7, f"<div>{self.link(1)} {self.words(2)}</div>")
                + f"<p>{self.words(30)}</p>"
            )
            comments.append(
                self.choice(
                    [
                        comment,
                        self.box("article", "comment comment-body reply item", comment),
                    ]
                )
            )
        inner = self.maybe(0.6, f"<h3>{self.words(1)}</h3>") + "".join(comments)
        return self.box("", ATTRIBUTE_TOKENS["comment"], inner, label)

    def insert(self, label: str = "") -> str:
        """Generate an advert, notice or form. Inside an article, it is always identifiable by its tag or class."""
        text = self.words(self.choice([4, 12, 40]))
        attr = self.choice(ATTRIBUTE_TOKENS["insert"].split())
        inner = self.choice(
            [
                text,
                f"<p>{text}</p>",
                f"<p>{text} {self.link(2)}</p>",
                self.link(6),
                self.links(1),
            ]
        )
        attr = self.choice([attr, attr, attr, "banner", "sidebar"])
        attr = self.maybe(1 if label else self.named, f' class="{attr}"')
        blocks = [
            f"<aside{label}>{inner}</aside>",
            f"<form{label}><p>{text}</p><label>{self.words(2)}</label></form>",
        ]
        return self.choice(
            [f"<div{attr}{label}>{inner}</div>"] * 4
            + [f"<p{attr}{label}>{text}</p>", *blocks]
        )
