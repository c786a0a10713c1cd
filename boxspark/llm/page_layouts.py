"""Synthetic training pages for the default extraction model, based on common site layouts.

Generated pages are labelled by construction. Layouts vary in their use of semantic elements,
descriptive class names, tables and plain divs, so the model has to learn from tags, class names,
links and text lengths together. The words themselves are not features, so the text is filler.
"""

import random

from boxspark.llm.dom import HINTS

_NEUTRAL_NAMES = (
    "box col container grid inner layout page panel row wrap wrapper".split()
)
_SEMANTIC_TAGS = {"menu": "nav", "head": "header", "frame": "footer", "side": "aside"}


def generate_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Generate ``count`` pages as (HTML, main content block texts) pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.semantic = rng.random() < 0.55
        self.named = rng.random() < 0.8
        self.content: list[str] = []
        self.written = 0

    def page(self) -> tuple[str, list[str]]:
        if self.sometimes(0.02):
            return self.kept(1, 100), self.content
        if self.sometimes(0.06):
            return self.unboxed(), self.content
        body = self.article()
        if self.sometimes(0.05):
            return body, self.content
        body = self.some(self.advert, self.menu, share=0.2) + body
        body += self.some(
            self.comments, self.related, self.advert, self.form, share=0.3
        )
        if self.sometimes(0.5):
            body = self.box("content", body, "main")
        sidebar = self.some(self.sidebar, share=0.6)
        columns = self.chance.sample([body, sidebar], 2)
        if not self.semantic and self.sometimes(0.2):
            header_row, footer_row = (
                self.some(lambda: f"<tr><td>{self.line(15)}") for _ in range(2)
            )
            body = (
                f"<table>{header_row}<tr><td>{'<td>'.join(columns)}{footer_row}</table>"
            )
        else:
            body = self.wrapped("".join(columns))
        top = self.some(self.notice, self.header, self.menu, self.advert, share=0.55)
        bottom = self.some(self.form, self.notice, share=0.2) + self.some(
            self.footer, share=0.9
        )
        return (
            f"<html><body>{self.wrapped(top + body + bottom)}</body></html>",
            self.content,
        )

    def unboxed(self) -> str:
        """Generate a page whose content is directly in the body, without a container element."""
        self.semantic = self.named = True
        text = self.some(lambda: f"<h1>{self.kept(1, 12)}</h1>") + self.several(
            self.passage
        )
        return (
            self.some(self.menu, self.advert, share=0.3) + text + self.some(self.footer)
        )

    def article(self) -> str:
        title = ""
        if self.sometimes(0.85):
            level = self.chance.choice("11112")
            title = f"<h{level}>{self.kept(1, 12)}</h{level}>"
            title = self.box("head", title) if self.sometimes(0.15) else title
        passages = []
        for _ in range(self.chance.choice([1, 1, 2, 3, 4, 6, 9, 14, 25])):
            passages.append(self.passage())
            if self.sometimes(0.1) and (self.named or self.semantic):
                boilerplate_builders = [
                    self.advert,
                    self.related,
                    self.tools,
                    self.form,
                    self.notice,
                ]
                passages.append(self.chance.choice(boilerplate_builders)(plainly=True))
        text = "".join(passages)
        text = self.box("content", text, "section") if self.sometimes(0.3) else text
        if self.named:
            text += self.some(self.tools, self.footer, self.comments, share=0.15)
        return self.box(
            "content", title + text, self.chance.choice(["article"] * 4 + ["main"])
        )

    def passage(self) -> str:
        draw = self.chance.random()
        if draw < 0.62:
            return f"<p>{self.kept(1, self.chance.choice([4, 30, 80, 160]))}</p>"
        if draw < 0.7:
            prefix = self.words(2, 30)
            link = self.words(1, 6)
            suffix = self.words(1, 20)
            self.content.append(f"{prefix} {link} {suffix}")
            return f'<p>{prefix} <a href="/">{link}</a> {suffix}</p>'
        if draw < 0.75:
            return f"<ul>{self.several(lambda: f'<li>{self.kept(1, 20)}')}</ul>"
        if draw < 0.78:
            rows = self.several(
                lambda: f"<tr><td>{self.kept(1, 4)}<td>{self.kept(1, 8)}"
            )
            return f"<table>{rows}</table>"
        if draw < 0.81:
            return f"<section><h2>{self.kept(1, 8)}</h2><p>{self.kept(5, 90)}</p></section>"
        if draw < 0.84:
            return f"{self.kept(3, 90)}<p></p>"
        tag = self.chance.choice(
            ["h2", "h3", "blockquote", "pre", "div", "div", "figure"]
        )
        return f"<{tag}>{self.kept(1, 8 if tag[0] == 'h' else 60)}</{tag}>"

    def menu(self) -> str:
        return self.box("menu", self.links(2))

    def header(self) -> str:
        tag = self.chance.choice(["div", "div", "p", "h2", "h1"])
        site_name = f"<{tag}>{self.words(1, 8)}</{tag}>"
        return self.box("head", site_name + self.some(self.menu, self.form))

    def footer(self) -> str:
        return self.box("frame", self.line(30) + self.some(lambda: self.links(3)))

    def sidebar(self) -> str:
        parts = self.some(
            self.related, self.advert, self.form, lambda: self.line(60), share=0.6
        )
        return self.box("side", parts or self.links(4))

    def related(self, plainly: bool = False) -> str:
        heading = self.some(lambda: f"<h3>{self.words(1, 3)}</h3>")
        return self.box("side", heading + self.links(10), plainly=plainly)

    def advert(self, plainly: bool = False) -> str:
        return self.box("advert", self.line(30), plainly=plainly)

    def notice(self, plainly: bool = False) -> str:
        return self.box("notice", self.line(45), plainly=plainly)

    def tools(self, plainly: bool = False) -> str:
        caption = self.some(lambda: self.words(1, 3))
        return self.box("tools", caption + self.links(1), plainly=plainly)

    def form(self, plainly: bool = False) -> str:
        return f"<form>{self.line(20)}<input></form>"

    def comments(self) -> str:
        def build_comment() -> str:
            text = self.some(lambda: f"<div>{self.words(1, 4)}</div>") + self.line(120)
            container = self.box(
                "comments", text, self.chance.choice(["article", "div", "li"])
            )
            return self.chance.choice([container, f"<div>{text}</div>", text])

        heading = self.some(lambda: f"<h3>{self.words(1, 2)}</h3>")
        return self.box(
            "comments", heading + self.several(build_comment), "section", plainly=True
        )

    def links(self, max_words: int) -> str:
        def build_link() -> str:
            return f'<a href="/">{self.words(1, max_words)}</a>'

        if self.sometimes(0.65):
            return f"<ul>{self.several(lambda: f'<li>{build_link()}</li>')}</ul>"
        return self.several(lambda: f"{build_link()} | ")

    def line(self, max_words: int) -> str:
        text = self.words(2, max_words)
        return f"<p>{text}</p>" if self.sometimes(0.5) else f"{text} "

    def box(
        self, hint: str, inner_html: str, tag: str | None = None, plainly: bool = False
    ) -> str:
        """Wrap a page section in a container. ``plainly`` forces a descriptive tag or class."""
        tag = (tag or _SEMANTIC_TAGS.get(hint, "div")) if self.semantic else "div"
        if tag in ("div", "section"):
            use_hint = plainly or self.named
        else:
            use_hint = self.named and self.sometimes(0.4)
        class_name = self.chance.choice(
            HINTS[hint].split() if use_hint else _NEUTRAL_NAMES
        )
        if use_hint and self.sometimes(0.15):
            class_name = f"{self.chance.choice(HINTS['content'].split())}-{class_name}"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        while self.sometimes(0.35):
            class_name = self.chance.choice(
                [*_NEUTRAL_NAMES, "content", "with-sidebar"]
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def words(self, min_words: int, max_words: int) -> str:
        self.written += 1
        return f"w{self.written}" + " words" * (
            self.chance.randint(min_words, max_words) - 1
        )

    def kept(self, min_words: int, max_words: int) -> str:
        self.content.append(self.words(min_words, max_words))
        return self.content[-1]

    def some(self, *builders, share: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self.sometimes(share))

    def several(self, builder) -> str:
        return "".join(builder() for _ in range(self.chance.randint(1, 6)))

    def sometimes(self, share: float) -> bool:
        return self.chance.random() < share
