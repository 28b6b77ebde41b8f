"""Synthetic pages labelled with their main text, to train the block tree when no data is available.

Pages are assembled from common components of typical length. Half have no semantic markup, and in
many of the rest the markup is misleading, so the tree has to learn from the text itself.
"""

from __future__ import annotations

import random

_NUM_PAGES = 1000


def generate_sample_pages() -> list[tuple[str, str]]:
    """Return a deterministic list of (HTML, main text) pairs."""
    pages = (
        _PageBuilder(random.Random(seed), is_marked=seed % 2 == 0)
        for seed in range(_NUM_PAGES)
    )
    return [(page.html(), "\n".join(page.main)) for page in pages]


class _PageBuilder:
    def __init__(self, rng: random.Random, is_marked: bool):
        self.dice = rng
        self.is_marked = is_marked
        self.main = []
        self.is_declared = is_marked and rng.random() < 0.75
        self.is_brief = self.is_declared and rng.random() < 0.45
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def html(self) -> str:
        maybe = self.maybe
        wrap = self.marked
        boilerplate = self.other
        before_article = [
            maybe(0.3, wrap("div class=cookie", boilerplate("p", 12, 60, linked=0.1)))
            * self.is_marked,
            wrap(
                "header",
                maybe(0.6, boilerplate("div", 1, 4))
                + maybe(0.2, boilerplate("div", 3, 9)),
            ),
            maybe(0.9, wrap("nav", self.links(3, 7, longest=2))),
            maybe(0.4, wrap("div class=ad", boilerplate("div", 3, 16))),
        ]
        widget = boilerplate("h3", 1, 3) + maybe(
            0.5 * self.is_marked, boilerplate("p", 10, 70)
        )
        teaser = boilerplate("h2", 3, 9, linked=1) + boilerplate(
            "p", 8, 30, linked=0.5 * (not self.is_marked)
        )
        comments = "".join(
            maybe(0.7, boilerplate("div", 1, 6))
            + boilerplate(self.paragraph_tag, 3, 120)
            for _ in range(self.dice.randint(1, 4))
        )
        sidebar_tag = self.dice.choice(["aside", "div class=sidebar", "div id=sidebar"])
        link_bar = boilerplate(
            self.small_tag(), 2, 9, linked=self.dice.choice([0.7, 0.85, 1])
        )
        footer = maybe(0.7, link_bar) + boilerplate(self.small_tag(), 3, 14)
        after_article = [
            maybe(0.25, wrap("section id=comments", f"<h3>3 comments</h3>{comments}")),
            maybe(
                0.4,
                wrap(
                    sidebar_tag,
                    widget + self.links(0 if self.is_marked else 2, 4, longest=9),
                ),
            ),
            maybe(0.15, wrap("aside", wrap("article", teaser))),
            maybe(0.9, wrap("footer", footer)),
        ]
        body = (
            maybe(0.85, "".join(before_article))
            + self.article()
            + maybe(0.9, "".join(after_article))
        )
        wrapper = self.dice.choice(
            ["form", "div class='site right-sidebar'", "div", "div", "div"]
        )
        return self.marked(wrapper, body)

    def article(self) -> str:
        rng = self.dice
        heading_tag = self.dice.choice(["h1"] * 7 + ["h2", "h2", None])
        headline = self.text(heading_tag, 1, rng.choice([4, 14])) if heading_tag else ""
        parts = [self.text("p", 1, 12) if self.is_brief else self.paragraph()]
        parts += [self.part() for _ in range(rng.randint(0, 6))]
        body = "".join(parts)
        if not self.is_declared:
            return headline + body
        element = rng.choice(["article", "article", "main", "div class=post"])
        if not self.is_brief and rng.random() < 0.15:
            return headline + self.marked(element, body)
        if headline and rng.random() < 0.25:
            headline = self.marked(
                "header", headline + self.maybe(0.6, self.other("p", 2, 8))
            )
        distractor = self.marked(
            "article", self.other("h2", 1, 5) + self.other("p", 8, 45)
        )
        siblings = self.maybe(0.7, distractor) + self.maybe(
            0.7, self.other(self.small_tag(), 5, 40)
        )
        is_lead_article = "<h1>" in headline and not self.is_brief
        return self.marked(element, headline + body) + siblings * is_lead_article

    def part(self) -> str:
        rng, draw = self.dice, self.dice.random()
        if self.is_brief:
            return self.text("p", 1, rng.choice([4, 4, 16, 90]))
        if draw < 0.2:
            can_end_article = self.is_declared or self.paragraph_tag == "p"
            return self.text(self.paragraph_tag, 1, 20) + (
                "" if can_end_article else self.paragraph()
            )
        if draw < 0.3:
            return self.text("h2", 1, 6) + self.paragraph()
        if draw < 0.38:
            items = "".join(self.text("li", 1, 20) for _ in range(rng.randint(2, 4)))
            return items + ("" if self.is_declared else self.paragraph())
        if draw < 0.43:
            return self.links(1, 3, longest=10) + self.paragraph()
        if draw < 0.55 and self.is_marked:
            element = rng.choice(["aside", "form", "div class=ad"])
            return self.marked(element, self.other(self.small_tag(), 1, 60))
        if draw < 0.65 and self.is_declared:
            element, count = rng.choice(
                [("section id=side-effects", 1), ("div class=share", 3)]
            )
            section = self.text("h2", 1, 4) + "".join(
                self.paragraph() for _ in range(count)
            )
            return self.marked(element, section)
        if draw < 0.73 and self.is_declared:
            return self.text("p", 3, 20, linked=rng.choice([0.5, 0.7, 0.9]))
        return self.paragraph()

    def paragraph(self) -> str:
        max_words = self.dice.choice([45, 45, 160])
        link_density = self.dice.choice([0, 0, 0, 0.1, 0.3])
        return self.text(
            self.paragraph_tag, 18 if self.main[1:] else 25, max_words, link_density
        )

    def small_tag(self) -> str:
        return self.dice.choice(
            ["div", "p"] if self.is_marked else ["div", "div", "div", "p"]
        )

    def links(self, min_links: int, max_links: int, longest: int) -> str:
        count = self.dice.randint(min_links, max_links)
        return "".join(self.other("li", 1, longest, linked=1) for _ in range(count))

    def text(self, tag: str, min_words: int, max_words: int, linked: float = 0) -> str:
        words = ["story"] * self.dice.randint(min_words, max_words)
        self.main.append(" ".join(words))
        return _render_block(tag, words, linked)

    def other(self, tag: str, min_words: int, max_words: int, linked: float = 0) -> str:
        return _render_block(
            tag, ["other"] * self.dice.randint(min_words, max_words), linked
        )

    def maybe(self, probability: float, html: str) -> str:
        return html if self.dice.random() < probability else ""

    def marked(self, element: str, html: str) -> str:
        element = element if self.is_marked else "div"
        return f"<{element}>{html}</{element.split()[0]}>"


def _render_block(tag: str, words: list[str], linked: float) -> str:
    num_linked = round(len(words) * linked)
    return f"<{tag}><a href=/>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}</{tag}>"
