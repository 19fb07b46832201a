"""Generate synthetic labelled pages to bootstrap an extractor when no hand-labelled data is available.

Placeholder text is rendered in common layout styles: semantic tags, named `div`s and anonymous `div`s. The
extractor's features don't depend on the words, so it learns only page structure from these examples.
"""

from __future__ import annotations

from random import Random

from marketloom.llm.html_features import CONTENT, ROLE_KEYWORDS

_TAGS = {
    CONTENT: "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PARAGRAPH = "<p>{}</p>"
_OTHER_PARAGRAPHS = ("<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>")


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random, self.main_text = Random(seed), []
        self.style = self.random.choice(["semantic", "named", "anonymous"])
        self.paragraph = (
            self.random.choice(_OTHER_PARAGRAPHS) if self.maybe(0.25) else _PARAGRAPH
        )

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return self.random.randbytes(3 * count).hex(" ", 3)

    def prose(self, max_words: int = 120) -> str:
        return self.words(1 if self.maybe(0.2) else 8, max_words) + (
            "." if self.maybe(0.85) else ""
        )

    def some(self, min_count: int, max_count: int, *builders) -> str:
        return "".join(
            self.random.choice(builders)()
            for _ in range(self.random.randint(min_count, max_count))
        )

    def box(self, role: str, inner_html: str) -> str:
        if self.style == "anonymous" and role != "form":
            return f"<div>{inner_html}</div>"
        if role in _TAGS and (self.style == "semantic" or role == "form"):
            return f"<{_TAGS[role]}>{inner_html}</{_TAGS[role]}>"
        tag = self.random.choice(
            ["div", "div", "section"] + ([] if "<" in inner_html else ["p"])
        )
        return f'<{tag} class="{self.random.choice(ROLE_KEYWORDS[role].split())}">{inner_html}</{tag}>'

    def links(self, max_words: int = 2) -> str:
        if self.maybe(0.3):
            return self.some(
                2, 6, lambda: f'<a href="/">{self.words(1, max_words)}</a> | '
            )
        return (
            "<ul>"
            + self.some(
                2, 7, lambda: f'<li><a href="/">{self.words(1, max_words)}</a></li>'
            )
            + "</ul>"
        )

    def remark(self, max_words: int = 40) -> str:
        return (
            self.prose(max_words)
            if self.maybe(0.5)
            else self.some(1, 2, lambda: f"<p>{self.prose(max_words)}</p>")
        )

    def heading(self) -> str:
        level = self.random.randint(2, 4)
        return f"<h{level}>{self.words(1, 4)}</h{level}>" if self.maybe(0.6) else ""

    def menu(self) -> str:
        return self.box("menu", self.links())

    def notice(self) -> str:
        return self.box(
            self.random.choice(["notice", "advert", "advert", "extra", "hidden"]),
            self.remark(),
        )

    def unmarked(self) -> str:
        """Generate an ad that differs from the article's paragraphs only by its tag."""
        return f"<div>{self.prose(25)}</div>" if self.paragraph == _PARAGRAPH else ""

    def form(self) -> str:
        return self.box(
            "form", f"{self.remark(15)}<input><button>{self.words(1, 2)}</button>"
        )

    def sidebar(self) -> str:
        return self.box(
            "sidebar",
            self.heading()
            + self.some(1, 2, lambda: self.links(8), lambda: self.remark(80)),
        )

    def comments(self) -> str:
        def build_comment() -> str:
            inner_html = (
                f"<div>{self.words(1, 3)}</div>" if self.maybe(0.6) else ""
            ) + self.remark(120)
            return self.random.choice(
                [
                    self.box("comment", inner_html),
                    self.box(CONTENT, inner_html),
                    f"<div>{inner_html}</div>",
                ]
            )

        return self.box("comment", self.heading() + self.some(1, 6, build_comment))

    def kept(self, tag: str | None, text: str) -> str:
        """Record `text` as main text and render it in `tag`, or with the page's paragraph template if `tag` is None."""
        self.main_text.append(text)
        first_word, space, rest = text.partition(" ")
        inner_html = (
            f'<a href="/">{first_word}</a>{space}{rest}'
            if rest and self.maybe(0.2)
            else text
        )
        return (
            f"<{tag}>{inner_html}</{tag}>" if tag else self.paragraph.format(inner_html)
        )

    def paragraphs(self) -> str:
        return self.some(1, 4, lambda: self.kept(None, self.prose()))

    def passage(self) -> str:
        def build_items(tag: str) -> str:
            return self.some(2, 4, lambda: self.kept(tag, self.words(1, 15)))

        return self.some(
            1,
            1,
            lambda: self.kept(
                self.random.choice(["h2", "h3", "h4", "pre", "blockquote"]),
                self.words(1, 12),
            ),
            lambda: "<{0}>{1}</{0}>".format(
                self.random.choice(["ul", "ol"]), build_items("li")
            ),
            lambda: f"<table><tr>{build_items('th')}</tr><tr>{build_items('td')}</tr></table>",
            lambda: f"<blockquote>{self.paragraphs()}</blockquote>",
            lambda: f"<section>{self.kept('h2', self.words(1, 8))}{self.paragraphs()}</section>",
            lambda: f"<figure><img>{self.kept('figcaption', self.prose(20))}</figure>",
        )

    def article(self) -> str:
        header = (
            self.kept(self.random.choice(["h2", "div", *["h1"] * 6]), self.words(1, 12))
            if self.maybe(0.9)
            else ""
        )
        if header.startswith("<h1") and self.style != "anonymous" and self.maybe(0.25):
            header = self.box(
                "header",
                header
                + (self.box("extra", self.words(2, 6)) if self.maybe(0.6) else ""),
            )
        marked_builders = (
            [self.menu] if self.style == "anonymous" else [self.notice, self.sidebar]
        )
        boilerplate_builders = [self.form, self.unmarked, *marked_builders]
        passage_builders = [self.passage] * self.random.choice([0, 4])
        body = self.paragraphs() + self.some(
            0, 6, *[self.paragraphs] * 4, *passage_builders, *boilerplate_builders
        )
        if self.maybe(0.15):
            return self.box(CONTENT, header + self.box(CONTENT, body))
        comments = (
            self.comments() if self.style != "anonymous" and self.maybe(0.2) else ""
        )
        return self.box(
            CONTENT,
            header + (f"<div>{body}</div>" if self.maybe(0.25) else body) + comments,
        )

    def page(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self.random.choice(["div", "p", "h1"]), self.words(1, 4)
        )
        header = (
            self.box("header", site_name + self.some(0, 1, self.menu))
            if self.maybe(0.6)
            else ""
        )
        header += self.some(0, 3, self.menu, self.notice, self.form, self.unmarked)
        body = self.article() if self.maybe(0.95) else ""
        body += self.some(0, 2, self.comments, self.sidebar, self.notice)
        if self.maybe(0.5):
            body = "<{0}>{1}</{0}>".format(
                "main" if self.style == "semantic" else "div", body
            )
        left_sidebar, right_sidebar = (
            self.sidebar() if self.maybe(0.3) else "" for _ in range(2)
        )
        layout = self.random.choice(
            [
                "{}{}{}",
                "{}{}{}",
                "<div>{}{}{}</div>",
                "<table><tr><td>{}<td>{}<td>{}</table>",
            ]
        )
        footer = self.box(
            "footer",
            self.some(
                1, 2, self.links, self.remark, lambda: f"<p>© {self.words(2, 9)}</p>"
            ),
        )
        return (
            header
            + layout.format(left_sidebar, body, right_sidebar)
            + footer
            + self.some(0, 1, self.notice)
        )


def generate_synthetic_pages(count: int) -> list[tuple[str, str]]:
    """Generate `count` (HTML, main text) pairs. The output is deterministic."""
    return [
        (generator.page(), "\n\n".join(generator.main_text))
        for generator in map(_PageGenerator, range(count))
    ]
