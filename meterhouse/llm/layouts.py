"""Generate labelled synthetic pages to train the extractor on layouts that a crawl may lack.

Each page uses a random markup dialect: semantic tags, descriptive class names or opaque class
names. The text is filler, since no feature depends on the actual words.
"""

from random import Random

from meterhouse.llm.dom import HINTS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_SEMANTIC_TAGS |= {"content": "article", "form": "form"}
_WRAPPER_CLASSES = [
    "container",
    "page",
    "site-content",
    "sidebar-on",
    "layout ads-shown",
    "row",
]


def generate_labelled_layouts(n_pages: int, seed: int = 0) -> list[str]:
    """Generate HTML pages whose main text is marked with ``LABEL_ATTRIBUTE``."""
    return [
        _LayoutGenerator(Random(f"{seed}:{page_idx}")).page()
        for page_idx in range(n_pages)
    ]


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.dialect = rng.choices(["semantic", "classes", "opaque"], [3, 3, 4])[0]
        self.is_bare = rng.random() < 0.3
        self.paragraph_tag = rng.choices(["p", "div", "span"], [7, 2, 1])[0]

    def page(self) -> str:
        if self.random.random() < 0.06:
            content = (
                self.words(1, 200)
                if self.random.random() < 0.4
                else self.paragraphs(1, 5)
            )
            return self.element("body", content, main=True)
        columns = [self.maybe(0.4, self.sidebar), self.maybe(0.2, self.advert)]
        main_column = self.maybe(0.96, self.article) + self.maybe(0.4, self.comments)
        if self.random.random() < 0.4:
            main_column = self.element(
                "main" if self.dialect == "semantic" else "div", main_column
            )
        columns.insert(self.random.randrange(3), main_column)
        top = [
            (0.3, self.notice),
            (0.5, self.header),
            (0.8, self.menu),
            (0.4, self.advert),
        ]
        bottom = [(0.2, self.form), (0.2, self.notice), (0.9, self.footer)]
        before, after = (
            "".join(self.maybe(*part) for part in parts) for parts in (top, bottom)
        )
        page = self.wrapped(before + self.wrapped("".join(columns)) + after)
        if self.random.random() < 0.08:
            page = f"<table><tr><td>{before}<tr><td>{'<td>'.join(columns)}<tr><td>{after}</table>"
        return self.element(
            "body", f"<form>{page}</form>" if self.random.random() < 0.04 else page
        )

    def article(self) -> str:
        content = [
            lambda: self.paragraphs(1, 3),
            self.heading,
            self.listing,
            self.quote,
            self.table,
        ]
        boilerplate = [self.advert, self.sidebar, self.form, self.notice, self.menu]
        noise = boilerplate if self.dialect != "opaque" else []
        factories = content + noise
        weights = [12, 2, 1, 1, 0.5] + [0.5] * len(noise)
        sampled_factories = self.random.choices(
            factories, weights, k=self.random.choice([0, 1, 3, 5, 9])
        )
        blocks = [self.paragraphs(1, 2), *(factory() for factory in sampled_factories)]
        if self.random.random() < 0.45:
            blocks = [
                self.paragraphs(1, 1)
                for _ in range(self.random.choice([1, 2, 3, 5, 8, 20]))
            ]
        if noise and self.random.random() < 0.4:
            blocks.insert(
                self.random.randint(0, len(blocks)), self.random.choice(noise)()
            )
        if self.random.random() < 0.25:
            tag = self.random.choice(["div", "section"])
            css_class = self.maybe(0.5, lambda: "part")
            blocks = [self.element(tag, block, css_class) for block in blocks]
        body = "".join(blocks)
        if self.random.random() < 0.3:
            body = self.element(
                self.random.choice(["div", "section"]), body, self.name("content")
            )
        title = self.maybe(0.6, self.title)
        if self.dialect == "semantic" and self.random.random() < 0.2:
            title = self.element("header", title)
        body += (
            self.maybe(0.15, self.comments) + self.maybe(0.1, self.footer)
            if noise
            else ""
        )
        if noise and self.random.random() < 0.08:
            paragraphs = self.several(
                1, 9, lambda: self.element("p", self.words(3, 120), main=True)
            )
            return title + paragraphs
        if self.random.random() < 0.1:
            return title + self.region("content", body, main=True)
        return self.region("content", title + body, main=True)

    def title(self) -> str:
        tag = self.random.choices(["h1", "h2"], [9, 1])[0]
        return self.element(tag, self.words(1, 14), main=True)

    def paragraphs(self, min_count: int, max_count: int) -> str:
        def make_paragraph() -> str:
            text = self.words(1, self.random.choice([8, 60, 160])) + self.maybe(
                0.2, self.link
            )
            return self.element(self.paragraph_tag, text)

        return self.several(min_count, max_count, make_paragraph)

    def heading(self) -> str:
        return self.element(self.random.choice(["h2", "h3"]), self.words(1, 8))

    def listing(self) -> str:
        return self.element(
            "ul", self.several(2, 6, lambda: f"<li>{self.words(1, 25)}")
        )

    def quote(self) -> str:
        inner = (
            self.paragraphs(1, 2) if self.random.random() < 0.5 else self.words(3, 60)
        )
        return self.element(self.random.choice(["blockquote", "pre"]), inner)

    def table(self) -> str:
        rows = self.several(
            2, 4, lambda: f"<tr><td>{self.words(1, 4)}<td>{self.words(1, 9)}"
        )
        return self.element("table", rows)

    def links(self) -> str:
        if self.random.random() < 0.3:
            return self.several(2, 8, lambda: self.link() + " | ")
        return self.element("ul", self.several(2, 7, lambda: f"<li>{self.link()}"))

    def menu(self) -> str:
        return self.region("menu", self.links())

    def header(self) -> str:
        site_name = self.element(
            self.random.choice(["div", "div", "p", "h1"]), self.link()
        )
        tagline = self.maybe(
            0.5, lambda: self.element(self.paragraph_tag, self.words(2, 12))
        )
        return self.region("header", site_name + tagline + self.maybe(0.4, self.menu))

    def footer(self) -> str:
        return self.region("footer", self.maybe(0.5, self.links) + self.blurb(30))

    def sidebar(self) -> str:
        tag = self.random.choice(
            ["div", "li", "article" if self.dialect == "semantic" else "div"]
        )

        def make_teaser() -> str:
            return self.element(tag, self.element("h3", self.link()) + self.blurb(25))

        variants = [
            self.links() + self.maybe(0.5, lambda: self.blurb(50)),
            self.blurb(40),
        ]
        variants.append(self.several(2, 4, make_teaser))
        return self.region(
            "sidebar", self.maybe(0.6, self.heading) + self.random.choice(variants)
        )

    def advert(self) -> str:
        return self.region("advert", self.blurb(30) + self.maybe(0.4, self.link))

    def notice(self) -> str:
        return self.region("notice", self.blurb(45) + self.maybe(0.6, self.link))

    def form(self) -> str:
        if self.random.random() < 0.4:
            return self.element("div", self.links(), self.name("form"), main=False)
        return self.element(
            "form", self.blurb(20) + "<input><button>go</button>", main=False
        )

    def comments(self) -> str:
        tag, css_class = self.random.choice(["div", "div", "li", "article"]), self.name(
            "comments"
        )
        css_class = css_class if self.random.random() < 0.6 else ""
        make_byline = self.random.choice(
            [self.link, lambda: self.words(1, 5), lambda: ""]
        )

        def make_comment() -> str:
            author = self.element("div", make_byline())
            return self.element(tag, author + self.paragraphs(1, 2), css_class)

        return self.region(
            "comments", self.maybe(0.7, self.heading) + self.several(1, 6, make_comment)
        )

    def blurb(self, base_max_words: int) -> str:
        multiplier = 1 if self.dialect == "opaque" else self.random.choice([1, 4])
        text = self.words(2, base_max_words * multiplier)
        return text if self.random.random() < 0.5 else self.element("p", text)

    def link(self) -> str:
        return f'<a href="/">{self.words(1, self.random.choice([2, 7]))}</a>'

    def words(self, min_count: int, max_count: int) -> str:
        return "filler " * self.random.randint(min_count, max_count)

    def maybe(self, probability: float, factory) -> str:
        return factory() if self.random.random() < probability else ""

    def several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def name(self, hint: str) -> str:
        if self.dialect == "opaque":
            return "" if self.is_bare else f"x{self.random.randrange(999)}"
        return self.random.choice(HINTS[hint].split())

    def region(self, hint: str, inner: str, main: bool = False) -> str:
        if hint == "content" and self.random.random() < 0.2:
            tags = ["div", "section", "td", *["main"] * (self.dialect != "opaque")]
            return self.element(self.random.choice(tags), inner, main=main)
        if self.dialect == "semantic" and hint in _SEMANTIC_TAGS:
            return self.element(_SEMANTIC_TAGS[hint], inner, main=main)
        return self.element("div", inner, self.name(hint), main)

    def wrapped(self, inner: str) -> str:
        while self.random.random() < 0.35:
            inner = self.element("div", inner, self.random.choice(_WRAPPER_CLASSES))
        return inner

    def element(
        self, tag: str, inner: str, css_class: str = "", main: bool | None = None
    ) -> str:
        label = (
            "" if main is None else f' {LABEL_ATTRIBUTE}="{"yes" if main else "no"}"'
        )
        return f'<{tag} class="{css_class}"{label}>{inner}</{tag}>'
