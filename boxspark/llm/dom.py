"""Parse HTML into a tree of block elements with text blocks as leaves, and extract node features.

Parsing is linear in the page size, even with unclosed tags or arbitrarily deep nesting.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import product

import numpy as np

from boxspark.llm.tree_crf import Forest

# Block elements grouped by the role used as a model feature. Any other element is inline.
ROLES = {
    "text": "",
    "page": "",
    "article": "article",
    "main": "main",
    "box": "div center",
    "section": "section details",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "quote": "blockquote pre",
    "figure": "figure figcaption caption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "header": "header",
    "footer": "footer address",
    "nav": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset legend",
}
# Keywords in class, id and role attributes, grouped by hint. The model learns each hint's weight.
HINTS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toc toolbar",
    "frame": "bottom contentinfo copyright foot footer legal masthead topbar",
    "head": "head header top",
    "side": "aside complementary more popular rail recommended related side sidebar widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "tools": "login search share sharing social",
}
# Words that carry no signal alone but are often concatenated with a hint, as in "commentlist".
_FILLER_WORDS = """area bar block box column container item left links list page panel right section site
    slot sub unit user wrap wrapper""".split()
# Caption patterns that identify a container when its markup provides no hint.
CAPTIONS = {
    "comments": r"(\d+ |no |readers?'? |user )?(comments?|responses|replies|kommentare"
    r"|commentaires|comentarios)|leave a (comment|reply)",
    "side": r"(related|popular|recent|more) (articles|posts|stories)|you (may|might) also like",
    "advert": r"advertisement|sponsored( content| links)?|anzeige|publicité|publicidad",
}
N_FEATURES = len(ROLES) + len(HINTS) + 14

_TAG_TO_ROLE = {tag: i for i, tags in enumerate(ROLES.values()) for tag in tags.split()}
_WORD_TO_HINT_BIT = {
    word: 1 << i for i, words in enumerate(HINTS.values()) for word in words.split()
}
_NAME_PARTS = dict.fromkeys(["", *_FILLER_WORDS], 0) | _WORD_TO_HINT_BIT
_COMPOUND_HINT_BITS = {
    a + b: _NAME_PARTS[a] | _NAME_PARTS[b] for a, b in product(_NAME_PARTS, repeat=2)
}
_CAPTION = re.compile(
    f"(?:{'|'.join(f'(?P<{hint}>{words})' for hint, words in CAPTIONS.items())})[ (\\d):]*",
    re.IGNORECASE,
)
_TEXT, _PAGE = 0, 1
_CONTAINER_ROLES = (_TAG_TO_ROLE["div"], _TAG_TO_ROLE["section"])

# Elements whose content is never rendered as body text.
_SKIPPED_TAGS = "script style title textarea noscript template svg iframe select button object".split()
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
# Elements that have neither content nor an end tag.
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# Document-level elements, whose names and styles carry no signal about any part of the page.
_DOCUMENT_TAGS = {"", "html", "head", "body"}
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Page:
    """A page's nodes in document order, so a parent precedes its children. Node 0 is the root."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    roles: list[int] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(
        self, parent: int, role: int, hints: int = 0, text: str = "", linked: int = 0
    ) -> int:
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.parents.append(parent)
        self.roles.append(role)
        self.hints.append(hints)
        self.texts.append(text)
        self.linked.append(min(linked, len(text)))
        return len(self.parents) - 1


class _Parser:
    def __init__(self):
        self.page = Page()
        # (tag, node) for each open block element. The node is None within a hidden subtree.
        self.stack: list[tuple[str, int | None]] = [("", self.page.add(-1, _PAGE))]
        self.open = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        # The inline tag currently suppressing text, with one entry per nesting level.
        self.hiding: list[str] = []

    def text(self, raw: str) -> None:
        if raw and not self.hiding:
            self.pieces.append(_unescape(raw))
            if self.in_link:
                self.linked += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        parent = self.stack[-1][1]
        if (text := " ".join("".join(self.pieces).split())) and parent is not None:
            node = self.page.add(parent, _TEXT, text=text, linked=self.linked)
            if caption := _CAPTION.fullmatch(text):
                self.name_box(node, _WORD_TO_HINT_BIT[caption.lastgroup])
        self.pieces, self.linked, self.hiding = [], 0, []

    def name_box(self, caption_node: int, hint: int) -> None:
        """Set a fallback hint on the container a caption starts, directly or in its first child."""
        page, node = self.page, caption_node
        while page.parents[node] == node - 1 and node > max(caption_node - 2, 0):
            node -= 1
            if page.roles[node] in _CONTAINER_ROLES and not page.linked[caption_node]:
                page.hints[node] = page.hints[node] or hint
                return

    def inline(self, tag: str, attributes: str) -> None:
        """Open an inline element. Custom elements with hints become containers; ads are skipped."""
        hints, displayed = _read_attributes(tag, attributes)
        if tag in _VOID_TAGS or attributes.endswith(('"/', "'/", " /")):
            return
        if self.hiding:
            self.hiding += [tag] * (tag == self.hiding[0])
        elif "-" in tag and (hints or self.open[tag]):
            self.start(tag, attributes)
        elif not displayed or hints & _WORD_TO_HINT_BIT["advert"]:
            self.hiding = [tag]

    def end_inline(self, tag: str) -> None:
        if self.hiding[:1] == [tag]:
            self.hiding.pop()
        elif self.open[tag]:
            self.end(tag)

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        while (top := self.stack[-1][0]) == "p" or top in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.pop()
        parent, (hints, displayed) = self.stack[-1][1], _read_attributes(
            tag, attributes
        )
        visible = displayed and parent is not None
        role = _TAG_TO_ROLE.get(tag, _TAG_TO_ROLE["div"])
        self.stack.append(
            (tag, self.page.add(parent, role, hints) if visible else None)
        )
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        self.end_block()
        self.in_link = False
        while self.open[tag] and self.pop() != tag:
            pass

    def pop(self) -> str:
        tag, _ = self.stack.pop()
        self.open[tag] -= 1
        return tag


def parse_page(source: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace within each block."""
    parser, pos, unclosed_tags = _Parser(), 0, set()
    while markup := _MARKUP.search(source, pos):
        parser.text(source[pos : markup.start()])
        pos, (closing, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _TAG_TO_ROLE and closing:
            parser.end(tag)
        elif tag in _TAG_TO_ROLE:
            parser.start(tag, attributes)
        elif tag in ("br", "hr"):
            parser.text(" ")
        elif tag in _END_TAG_PATTERNS and not closing and tag not in unclosed_tags:
            if attributes.endswith("/") and tag == "svg":
                continue
            if end_match := _END_TAG_PATTERNS[tag].search(source, pos):
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(source)
            else:
                unclosed_tags.add(tag)
        elif closing:
            parser.end_inline(tag)
        elif tag not in _DOCUMENT_TAGS:
            parser.inline(tag, attributes)
        if tag == "a":
            parser.in_link = not closing and "href" in attributes.lower()
    parser.text(source[pos:])
    parser.end_block()
    return parser.page


def build_page_forest(pages: list[Page]) -> tuple[Forest, np.ndarray]:
    """Combine one or more pages into a forest and a feature matrix with one row per node."""

    def concat_field(getter) -> np.ndarray:
        return np.concatenate([np.array(getter(page), np.int64) for page in pages])

    sizes = [len(page.parents) for page in pages]
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    forest = Forest(
        np.maximum(concat_field(lambda p: p.parents), 0) + roots,
        concat_field(lambda p: p.depths),
    )
    roles = concat_field(lambda page: page.roles)
    hints = concat_field(lambda page: page.hints)
    node_chars = concat_field(lambda page: [len(text) for text in page.texts])
    is_article = np.isin(roles, [_TAG_TO_ROLE["article"], _TAG_TO_ROLE["main"]])
    in_paragraph = roles[forest.parents] == _TAG_TO_ROLE["p"]
    counts = [
        node_chars,
        concat_field(lambda page: page.linked),
        node_chars > 0,
        node_chars * in_paragraph,
    ]
    counts += [
        is_article,
        roles == _TAG_TO_ROLE["h1"],
        hints == _WORD_TO_HINT_BIT["content"],
    ]
    chars, link_chars, blocks, paragraph_chars, articles, titles, content_nodes = (
        forest.totals(np.stack(counts, 1)).T
    )

    non_link_chars = chars - link_chars
    max_sibling_chars = np.zeros_like(non_link_chars)
    np.maximum.at(max_sibling_chars, forest.parents, non_link_chars * (roles != _PAGE))
    has_boilerplate_hint = hints > _WORD_TO_HINT_BIT["content"]
    features = [
        np.ones(len(roles)),
        chars == 0,
        np.log1p(np.minimum(chars, 1000)) / 7,
        np.log1p(np.minimum(blocks, 10)) / 3,
        link_chars / np.maximum(chars, 1),
        paragraph_chars / np.maximum(chars, 1),
        non_link_chars / np.maximum(non_link_chars[roots], 1),
        (non_link_chars == max_sibling_chars[forest.parents]) & (non_link_chars > 0),
        articles > is_article,
        (articles == 0) & (articles[roots] > 0),
        titles > 0,
        (titles == 0) & (titles[roots] > 0),
        content_nodes > (hints == _WORD_TO_HINT_BIT["content"]),
        has_boilerplate_hint & (titles == 0),
    ]
    flags = [
        roles[:, None] == np.arange(len(ROLES)),
        hints[:, None] >> np.arange(len(HINTS)) & 1,
    ]
    return forest, np.hstack([*flags, np.stack(features, 1)])


def _unescape(raw: str) -> str:
    try:
        return html.unescape(raw)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", raw))


def _get_hint_bits(name: str) -> int:
    hints = 0
    for word in map(str.lower, _NAME_WORD.findall(name)):
        hints |= _WORD_TO_HINT_BIT.get(word) or _COMPOUND_HINT_BITS.get(word, 0)
    return hints


def _read_attributes(tag: str, attributes: str) -> tuple[int, bool]:
    """Return the hint bitmask from an element's attributes or custom tag, and its visibility."""
    hints = _get_hint_bits(tag) if "-" in tag else 0
    displayed = True
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            hints |= _get_hint_bits(value)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            displayed = False
    return hints, displayed
