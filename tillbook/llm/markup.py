"""Tokenise an HTML page into block-level tags and the text blocks between them.

A token is a hash of its content and its DOM path, so identical tags or text under different paths
produce different tokens. The lowest three bits encode the token kind.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, batched

from xxhash import xxh3_64_intdigest

# Token kinds. A closing tag's token is its opening tag's token plus 1.
TEXT, LEAF, CONTAINER = 0, 2, 4
KIND_MASK = 7

# HTML tags grouped by how they lay out text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LEAF_TAGS = _HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure head hgroup legend li
    ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that a start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tags that are never part of an article, and class, id and role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as `has-sidebar` describe an element's context, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile("[a-z]+")


@dataclass(slots=True)
class Element:
    """A block-level element spanning token positions `start` to `end`, inclusive."""

    name: str
    token: int
    parent: "Element | None"
    start: int
    end: int = 0
    article: "Element | None" = None
    is_suspect: bool = False
    is_furniture: bool = False

    def holds(self, position: int) -> bool:
        return self.start <= position <= self.end


@dataclass(slots=True)
class Block:
    text: str
    position: int
    element: Element
    is_link: bool


class Page:
    """A parsed HTML page.

    Like a browser, the parser accepts any string: unclosed tags are closed with their parents and
    unmatched end tags are ignored.

    `prose` holds the text blocks that the markup does not identify as boilerplate, such as menus
    and adverts. `headline` is the first of them in an `h1`, preferring one inside an `article`.
    """

    def __init__(self, html: str):
        self.tokens: list[int] = []
        self.elements: list[Element] = []
        self._blocks: list[Block] = []
        self._element: Element | None = None
        self._open: list[tuple[str, bool, bool]] = []
        self._open_names: Counter[str] = Counter()
        self._muted = 0
        self._pieces: list[str] = []
        self._has_plain_text = False

        self._open_block("", "", False, False)
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for _, slash, name, attributes, text in batched(
            parts[1:], _MARKUP_PATTERN.groups + 1
        ):
            if slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_tag("")
        self.prose, self.headline = self._find_prose()

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(unescape(text))
            if not self._open_names["a"] and not text.isspace():
                self._has_plain_text = True

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link = not self._has_plain_text
                self._blocks.append(
                    Block(text, len(self.tokens), self._element, is_link)
                )
                self.tokens.append(_hash_token(text, self._element, TEXT))
            self._pieces, self._has_plain_text = [], False

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in ("br", "hr"):
            self._end_block()
        if name in _VOID_TAGS:
            return
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ((), False)
        )
        is_boilerplate = is_hidden or name in _BOILERPLATE_TAGS
        maybe_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        if name in _LEAF_TAGS or name in _CONTAINER_TAGS:
            while (
                self._element.name == "p"
                or self._element.name in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._end_tag(self._element.name)
            label = name if name in ("html", "body") else " ".join([name, *keywords])
            is_page_header = (
                name == "header" or "header" in keywords
            ) and not self._element.article
            maybe_boilerplate = maybe_boilerplate or is_page_header or name == "form"
            self._open_block(name, label, maybe_boilerplate, is_boilerplate)
        elif name == "a" or not attributes.endswith("/"):
            self._push(name, False, maybe_boilerplate or is_boilerplate)

    def _open_block(
        self, name: str, label: str, maybe_boilerplate: bool, is_boilerplate: bool
    ) -> None:
        self._end_block()
        parent = self._element
        token = _hash_token(label, parent, LEAF if name in _LEAF_TAGS else CONTAINER)
        element = Element(
            name,
            token,
            parent,
            len(self.tokens),
            0,
            None,
            maybe_boilerplate,
            is_boilerplate,
        )
        element.article = element if name == "article" else parent and parent.article
        self._element = element
        self.elements.append(element)
        self.tokens.append(token)
        self._push(name, True, False)

    def _push(self, name: str, is_block: bool, suppresses_text: bool) -> None:
        self._open.append((name, is_block, suppresses_text))
        self._open_names[name] += 1
        self._muted += suppresses_text

    def _end_tag(self, name: str) -> None:
        closed_tag = None if self._open_names[name] else name
        while closed_tag != name:
            closed_tag, is_block, suppresses_text = self._open.pop()
            self._open_names[closed_tag] -= 1
            self._muted -= suppresses_text
            if is_block:
                self._end_block()
                self._element.end = len(self.tokens)
                self.tokens.append(self._element.token + 1)
                self._element = self._element.parent

    def _find_prose(self) -> tuple[list[Block], Block | None]:
        self._mark_furniture()
        prose = [
            block
            for block in self._blocks
            if not block.element.is_furniture
            and (
                not block.is_link
                or block.element.name == "p"
                or block.element.name in _HEADING_TAGS
            )
        ]
        titles = [block for block in prose if block.element.name == "h1"]
        headline = min(
            titles, key=lambda title: not title.element.article, default=None
        )
        if headline and headline.element.article:
            prose = [
                block
                for block in prose
                if block.element.article is headline.element.article
            ]
        return prose, headline

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements and their descendants.

        Suspected boilerplate is exempt if it is a page wrapper, meaning that it contains a headline
        and most of the text.
        """
        char_counts = [0] * len(self.tokens)
        title_counts = [0] * len(self.tokens)
        for block in self._blocks:
            char_counts[block.position] = len(block.text)
            title_counts[block.position] = block.element.name == "h1"
        char_counts = list(accumulate(char_counts))
        title_counts = list(accumulate(title_counts))
        for element in self.elements[1:]:
            if element.parent.is_furniture:
                element.is_furniture = True
            elif element.is_suspect and element.name not in ("html", "body", "main"):
                start, end = element.start, element.end
                is_wrapper = (
                    title_counts[end] > title_counts[start]
                    and 2 * (char_counts[end] - char_counts[start]) > char_counts[-1]
                )
                element.is_furniture |= not is_wrapper


def _hash_token(label: str, parent: Element | None, kind: int) -> int:
    return (
        xxh3_64_intdigest(label.encode(), parent.token if parent else 0) >> 4 << 3
        | kind
    )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    keywords, is_hidden = [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            keywords += _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value))
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return keywords, is_hidden
