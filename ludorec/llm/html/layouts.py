"""Synthetic training pages in common site layouts, used because no real labeled pages are available.

The text is filler: the features depend on length, links, punctuation and structure, not meaning.
"""

from collections.abc import Callable
from random import Random

from ludorec.llm.html.dom import ANNOTATION_ATTRIBUTE

MAIN = f' {ANNOTATION_ATTRIBUTE}="1"'
NOT_MAIN = f' {ANNOTATION_ATTRIBUTE}="0"'
WORDS = ("a", "of", "word", "longer", "altogether")

HtmlFactory = Callable[[], str]


class SyntheticPage:
    """A random page whose sections are marked up with semantic tags, class names, both or neither."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.tagged, self.named = self.random.choices(
            [(1.0, 1.0), (1.0, 0.5), (0.0, 1.0), (0.5, 0.7), (0.0, 0.0)],
            [3, 2, 3, 1, 3],
        )[0]
        self.paragraph_tag = self.random.choices(["p", "div"], [6, 1])[0]
        # Some articles have short lines, lack full stops, or contain boilerplate keywords.
        self.short_rate = self.random.choice([0.05, 0.2, 0.3, 0.8])
        self.stop_rate = self.random.choice([0.95, 0.95, 0.8, 0.1])
        self.topic_rate = self.random.choice([0.0, 0.03, 0.1, 0.7])

    def html(self) -> str:
        """Generate the page HTML with its main content annotated."""
        main_column = self._some(0.2, self._menu, self._advert) + self._article()
        main_column += self._some(
            0.35, self._comments, self._teasers, self._form, self._advert
        )
        if self._chance(0.6):
            main_column = self._part("main", "main content", main_column)
        columns = [
            main_column,
            *(self._sidebar() for _ in range(self.random.choice([0, 0, 1, 1, 2]))),
        ]
        self.random.shuffle(columns)
        content = "".join(columns)
        if self._chance(0.1):
            content = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        elif self._chance(0.4):
            css_class = self.random.choice(["row", "content", "with-sidebar"])
            content = self._part("div", css_class, content)
        header = self._some(0.3, self._notice, self._advert)
        header += self._some(0.75, self._header, self._menu)
        body = (
            header
            + content
            + self._some(0.9, self._footer)
            + self._some(0.2, self._notice)
        )
        wrapper = self.random.choices(["span", "div", "form"], [10, 9, 1])[0]
        body_class = self.random.choice(["", "", "", "", "single-post", "has-sidebar"])
        return f'<html><body class="{body_class}"><{wrapper}>{body}</{wrapper}></body></html>'

    def _article(self) -> str:
        block_factories = [
            self._paragraph,
            self._subheading,
            self._list,
            self._quote,
            self._table,
        ]
        boilerplate_factories = [
            self._advert,
            self._teasers,
            self._form,
            self._sharing,
            self._notice,
        ]
        weight = self.random.choice([0, 1, 2])
        boilerplate_rate = self.random.choice([0, 0, 0.1, 0.25])
        blocks = [self._paragraph()]
        for _ in range(self.random.choice([0, 1, 2, 3, 5, 8, 12, 20])):
            if self._chance(boilerplate_rate):
                blocks.append(
                    f"<span{NOT_MAIN}>{self.random.choice(boilerplate_factories)()}</span>"
                )
            blocks.append(
                self.random.choices(block_factories, [24, 2 * weight, *3 * [weight]])[
                    0
                ]()
            )
        if self._chance(0.15):
            split = self.random.randrange(len(blocks))
            blocks = [
                self._part("section", "", "".join(part))
                for part in (blocks[:split], blocks[split:])
            ]
        body = "".join(blocks)
        if self._chance(0.35):
            body = self._part("div", "entry-content", body)
        level = self.random.choices([1, 2], [9, 1])[0]
        title = f"<h{level}{MAIN}>{self._prose(1, 14)}</h{level}>" * self._chance(0.93)
        if self._chance(0.15):
            title = self._part("header", "entry-header", title)
        trailing_html = self._some(0.12, self._sharing, self._comments, self._footer)
        body = f"<span{MAIN}>{body}</span>{trailing_html}"
        css_class = self.random.choice(["post", "post", "content"])
        if self._chance(0.08):
            return title + body
        if self._chance(0.12):
            return title + self._part("article", css_class, body)
        return self._part("article", css_class, title + body)

    def _paragraph(self) -> str:
        parts = [
            self._prose(1, 6) if self._chance(self.short_rate) else self._prose(7, 90)
        ]
        if self._chance(0.25):
            parts += [self._link(1, 6), self._prose(1, 25)]
        return f"<{self.paragraph_tag}>{' '.join(parts)}</{self.paragraph_tag}>"

    def _subheading(self) -> str:
        return f"<h3>{self._words(1, 7)}</h3>"

    def _list(self) -> str:
        return f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._prose(1, 30)}')}</ul>"

    def _quote(self) -> str:
        return (
            f"<blockquote>{'<p>' * self._chance(0.5)}{self._prose(4, 50)}</blockquote>"
        )

    def _table(self) -> str:
        row = f"<tr>{self._repeat(2, 3, lambda: f'<td>{self._words(1, 4)}')}"
        return f"<table>{row * self.random.randint(1, 3)}</table>"

    def _header(self) -> str:
        site_name = self._link(1, 3) if self._chance(0.7) else self._words(1, 3)
        tag = self.random.choices(["div", "h1", "h2"], [8, 1, 1])[0]
        tagline = f"<p>{self._prose(3, 14)}</p>" * self._chance(0.4)
        extras = self._some(0.3, self._menu, self._form)
        return self._part(
            "header", "header", f"<{tag}>{site_name}</{tag}>{tagline}{extras}"
        )

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links(1, 2))

    def _sharing(self) -> str:
        return self._part("div", "share", self._cue("Share") + self._links(1, 1))

    def _advert(self) -> str:
        body = (
            self._cue("Sponsored")
            + self._prose(3, 40)
            + self._link(1, 5) * self._chance(0.5)
        )
        return self._part(
            self.random.choice(["div", "aside"]), "ad", self._maybe_paragraph(body)
        )

    def _notice(self) -> str:
        body = (
            self._cue("Cookies")
            + self._prose(8, 40)
            + self._link(1, 2) * self._chance(0.5)
        )
        return self._part("div", "notice", self._maybe_paragraph(body))

    def _form(self) -> str:
        return f"<form>{self._maybe_paragraph(self._cue('Subscribe') + self._prose(1, 25))}</form>"

    def _teasers(self) -> str:
        def make_teaser() -> str:
            body = f"<h4>{self._link(3, 9)}</h4><p>{self._prose(6, 35)}</p>"
            return self._part(self.random.choice(["div", "article"]), "", body)

        body = (
            self._links(3, 9) if self._chance(0.6) else self._repeat(2, 4, make_teaser)
        )
        tag = self.random.choice(["div", "aside"])
        return self._part(tag, "related", self._subheading() + body)

    def _sidebar(self) -> str:
        about = self._repeat(
            1, 3, lambda: f"<p>{self._prose(8, 70)}</p>"
        ) * self._chance(0.6)
        extras = self._some(0.3, self._advert, self._form, self._teasers)
        links = self._links(1, 6) * self._chance(0.8)
        return self._part(
            "aside", "sidebar", self._subheading() + about + links + extras
        )

    def _comments(self) -> str:
        tag, css_class = self.random.choice(
            [("div", "comment"), ("article", "comment"), ("li", "")]
        )
        has_author = self._chance(0.8)
        has_links = self._chance(0.5)

        def make_comment() -> str:
            author = (
                f"<div>{self._link(1, 2) if has_links else self._words(1, 4)}</div>"
                * has_author
            )
            reply = '<a href="#">Reply</a>' * has_links
            return self._part(
                tag, css_class, f"{author}<p>{self._prose(3, 80)}</p>{reply}"
            )

        heading = f"<h3>{self._cue('Comments')}{self._words(1, 2)}</h3>" * self._chance(
            0.8
        )
        return self._part(
            "section", "comments", heading + self._repeat(1, 8, make_comment)
        )

    def _footer(self) -> str:
        legal = self._maybe_paragraph("© " * self._chance(0.7) + self._prose(2, 50))
        return self._part(
            "footer", "footer", self._links(1, 2) * self._chance(0.5) + legal
        )

    def _part(self, tag: str, css_class: str, content: str) -> str:
        tag = tag if self._chance(self.tagged) else "div"
        return (
            f'<{tag} class="{css_class * self._chance(self.named)}">{content}</{tag}>'
        )

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.3):
            return f"<div>{self._repeat(2, 7, lambda: self._link(min_words, max_words))}</div>"
        return f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._link(min_words, max_words)}')}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f' <a href="#">{self._words(min_words, max_words)}</a>'

    def _maybe_paragraph(self, content: str) -> str:
        return f"<p>{content}</p>" if self._chance(0.5) else content

    def _cue(self, keyword: str) -> str:
        return f"{keyword} " * self._chance(0.4)

    def _prose(self, min_words: int, max_words: int) -> str:
        keyword = "privacy " * self._chance(self.topic_rate)
        return (
            keyword
            + self._words(min_words, max_words)
            + "." * self._chance(self.stop_rate)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(WORDS, k=self.random.randint(min_words, max_words))
        )

    def _repeat(self, min_count: int, max_count: int, factory: HtmlFactory) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *factories: HtmlFactory) -> str:
        shuffled = self.random.sample(factories, len(factories))
        return "".join(factory() for factory in shuffled if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
