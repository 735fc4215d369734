"""Parse possibly malformed HTML into tag and text tokens linked to their elements."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_UNSPACED_CHAR_PAIR_PATTERN = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]{2}")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "html body div section article main aside nav header footer form center td details".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """p pre blockquote address figure figcaption ul ol li dl dt dd table caption thead tbody tfoot
    tr th hr summary fieldset dialog menu hgroup""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_AND_MEDIA_TAGS = frozenset(
    "button select label iframe object svg canvas audio video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}


@dataclass(eq=False)
class Element:
    """An HTML element with the token positions of its start and end tags.

    ``unread`` flags content that browsers don't render as text: hidden elements, controls and media.
    """

    name: str
    parent: "Element | None"
    naming: str = ""
    first: int = 0
    last: int = 0
    unread: bool = False

    def __post_init__(self):
        parent = self.parent
        self.block = self if self.name in BLOCK_TAGS else parent.block
        self.container = self if self.name in CONTAINER_TAGS else parent.container
        self.in_link = self.name == "a" or bool(parent and parent.in_link)

    def holds(self, position: int) -> bool:
        """Return whether the token at ``position`` is within this element, including its tags."""
        return self.first <= position <= self.last


class Token(NamedTuple):
    """A tag of ``element`` if ``text`` is None, otherwise a text node and its word count."""

    element: Element
    text: str | None = None
    words: int = 0


class Block(NamedTuple):
    """A span of ``text`` delimited by block-level tags or by two consecutive line breaks.

    ``holder`` is the innermost element that encloses the block, and ``place`` is the position of
    its first token. ``words`` is the word count and ``linked`` is the number of words inside links.
    In scripts written without spaces, two characters count as one word.
    """

    text: str
    holder: Element
    place: int
    words: int
    linked: int


class ParsedPage:
    """An HTML page parsed into ``tokens``, ``elements`` and ``blocks``.

    Comments, scripts and styles are skipped. As in a browser, unmatched end tags are ignored, and
    an unclosed element is implicitly closed with its parent or by the next element of its kind.
    """

    def __init__(self, source: str):
        self.tokens: list[Token] = []
        self.elements = [Element("html", None, first=-1)]
        self._open = list(self.elements)
        self._open_names = Counter()
        position = 0
        for tag in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[position : tag.start()])
            position = tag.end()
            if tag["closing"]:
                self._end(tag["name"].lower())
            elif tag["name"]:
                self._start(tag["name"].lower(), tag["attributes"])
        self._add_text(source[position:])
        for element in self._open:
            element.last = len(self.tokens)
        self.blocks = list(self._blocks())

    def _add_text(self, source: str) -> None:
        if source:
            text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", source)
            )
            unspaced_words = (
                0 if text.isascii() else len(_UNSPACED_CHAR_PAIR_PATTERN.findall(text))
            )
            self.tokens.append(
                Token(self._open[-1], text, len(text.split()) + unspaced_words)
            )

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS and self._open[-1].block.name == "p":
            self._end("p")
        while self._open[-1].block.name in _IMPLIED_END_TAGS.get(name, ()):
            self._end(self._open[-1].block.name)
        element = Element(
            name, self._open[-1], first=len(self.tokens), last=len(self.tokens)
        )
        if attributes:
            element.naming = " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
            flags = (
                _QUOTED_VALUE_PATTERN.sub(" ", attributes)
                .replace("=", " ")
                .lower()
                .split()
            )
            element.unread = "hidden" in flags or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes)
            )
        element.unread |= element.parent.unread or name in _CONTROL_AND_MEDIA_TAGS
        self.elements.append(element)
        self.tokens.append(Token(element))
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name in _CONTROL_AND_MEDIA_TAGS
        ):
            self._open.append(element)
            self._open_names[name] += 1

    def _end(self, name: str) -> None:
        while self._open_names[name] and (
            name in BLOCK_TAGS or self._open[-1].name not in BLOCK_TAGS
        ):
            element = self._open.pop()
            self._open_names[element.name] -= 1
            element.last = len(self.tokens)
            self.tokens.append(Token(element))
            if element.name == name:
                break

    def _blocks(self) -> Iterator[Block]:
        parts, positions, after_break = [], [], False
        for position, (element, text, num_words) in enumerate(
            [*self.tokens, Token(self.elements[0])]
        ):
            is_line_break = text is None and element.name == "br"
            if (
                text is None
                and element.name in BLOCK_TAGS
                or is_line_break
                and after_break
            ):
                if positions:
                    yield self._block(" ".join("".join(parts).split()), positions)
                parts, positions = [], []
            elif not element.unread:
                parts.append(" " if is_line_break else text or "")
                positions += [position] if num_words else []
            after_break = is_line_break or after_break and not num_words

    def _block(self, text: str, positions: list[int]) -> Block:
        tokens = [self.tokens[position] for position in positions]
        ancestor = tokens[0].element
        while not ancestor.holds(positions[-1]):
            ancestor = ancestor.parent
        word_tokens = [
            token for token in tokens if any(map(str.isalnum, token.text))
        ] or tokens
        link_words = sum(token.words for token in word_tokens if token.element.in_link)
        return Block(
            text,
            ancestor,
            positions[0],
            sum(token.words for token in word_tokens),
            link_words,
        )
