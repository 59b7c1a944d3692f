"""Lenient, linear-time HTML parser that builds a style tree and a list of text blocks.

Siblings with the same tag, classes and ID are merged into one node, so an article's paragraphs are scored together
and the tree shape is independent of page length. A single ``<br>`` is whitespace; two in a row end a block.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class Role(IntEnum):
    """An element's semantic role, inferred from its own tag and attributes."""

    BOX = 0
    PROSE = 1
    TITLE = 2
    ARTICLE = 3
    MAIN = 4
    HEADER = 5
    SUSPECT = 6
    CHROME = 7


# HTML tags grouped by their effect on text extraction, and keywords that commonly indicate boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_PROSE_TAGS = set(
    """blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr
    ul""".split()
)
_CONTAINER_TAGS = set(
    "address center details div fieldset hgroup section summary".split()
)
_LANDMARK_ROLES = {
    "article": Role.ARTICLE,
    "form": Role.SUSPECT,
    "h1": Role.TITLE,
    "header": Role.HEADER,
    "main": Role.MAIN,
}
_LANDMARK_ROLES |= dict.fromkeys("aside dialog footer menu nav".split(), Role.CHROME)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sidebar social sponsor sponsored subscribe""".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | set(_LANDMARK_ROLES)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_OR_TOPIC = re.compile(r"(?:category|has|no|tag|with)[-_]")
_DIGITS = re.compile(r"\d+")


@dataclass
class Node:
    """A group of elements that share a label path, with character counts that exclude child nodes."""

    parent: int
    label: str
    role: Role
    children: dict[str, int] = field(default_factory=dict)
    elements: int = 0
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    node: int
    is_hidden: bool
    is_link: bool


def _classify_element(tag: str, raw_attrs: str) -> tuple[str, Role, bool]:
    """Return an element's label, its role, and whether it is hidden or non-text."""
    attributes = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs)
    }
    names = attributes.get("class", "").split()
    # Skip heading and paragraph IDs, which are anchors generated from their text.
    if tag not in _PROSE_TAGS and tag != "h1" or tag in ("ol", "ul"):
        names += attributes.get("id", "").split()
    words = {
        word.lower()
        for name in names
        if not _STATE_OR_TOPIC.match(name)
        for word in _NAME_WORD.findall(name)
    }
    aria_role = attributes.get("role", "")
    if aria_role in _BOILERPLATE_ROLES or _LANDMARK_ROLES.get(tag) == Role.CHROME:
        role = Role.CHROME
    elif words & _BOILERPLATE_KEYWORDS:
        role = Role.SUSPECT
    elif tag == "header" or ("header" in words and tag in _CONTAINER_TAGS):
        role = Role.BOX if words & _ARTICLE_KEYWORDS else Role.HEADER
    elif aria_role in ("article", "main") or tag in _LANDMARK_ROLES:
        role = _LANDMARK_ROLES.get(aria_role) or _LANDMARK_ROLES[tag]
    else:
        role = Role.PROSE if tag in _PROSE_TAGS and not names else Role.BOX
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    return (
        " ".join([tag, role.name, *sorted({_DIGITS.sub("", name) for name in names})]),
        role,
        is_hidden,
    )


class Outline:
    """A parsed page: ``nodes`` with parents before children, and ``blocks`` of (node index, text) in document order."""

    def __init__(self, html: str):
        self.nodes = [Node(0, "", Role.BOX, elements=1)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("", "", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._described: dict[tuple[str, str], tuple[str, Role, bool]] = {}
        self._pending: list[str] = []
        self._after_break = False
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if not current.is_hidden:
            self._pending.append(unescape(text))
            self._after_break &= text.isspace()
            if current.is_link:
                self.nodes[current.node].link_chars += len(
                    "".join(self._pending[-1].split())
                )

    def _end_block(self) -> None:
        if words := "".join(self._pending).split():
            node_index = self._open[-1].node
            text = " ".join(words)
            self.blocks.append((node_index, text))
            self.nodes[node_index].chars += len(text) - len(words) + 1
        self._pending.clear()

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            if (tag, raw_attrs) not in self._described:
                self._described[tag, raw_attrs] = _classify_element(tag, raw_attrs)
            if tag in _BLOCK_TAGS:
                self._start_block(tag, *self._described[tag, raw_attrs])
            elif not raw_attrs.endswith("/") or tag == "a":
                self._start_inline(
                    tag,
                    *self._described[tag, raw_attrs][1:],
                    is_link=tag == "a" and "href" in raw_attrs,
                )

    def _start_inline(
        self, tag: str, role: Role, is_hidden: bool, is_link: bool
    ) -> None:
        """Open an inline element. Formatting-only tags are not tracked, so unclosed or misnested ones are harmless."""
        is_hidden = is_hidden or role >= Role.SUSPECT
        if is_link:
            self._end("a")
        if is_hidden or is_link or self._depths[tag]:
            parent = self._open[-1]
            self._push(
                _OpenElement(
                    tag,
                    parent.block_tag,
                    parent.node,
                    parent.is_hidden or is_hidden,
                    parent.is_link or is_link,
                )
            )

    def _start_block(self, tag: str, label: str, role: Role, is_hidden: bool) -> None:
        self._end_block()
        while (
            unclosed_tag := self._open[-1].block_tag
        ) == "p" or unclosed_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(unclosed_tag)
        parent = self._open[-1]
        node_index = self.nodes[parent.node].children.setdefault(label, len(self.nodes))
        if node_index == len(self.nodes):
            self.nodes.append(Node(parent.node, label, role))
        self.nodes[node_index].elements += 1
        self._push(
            _OpenElement(
                tag, tag, node_index, parent.is_hidden or is_hidden, parent.is_link
            )
        )

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        if depths := self._depths[tag]:
            depth = depths[-1]
            if self._open[depth - 1].node != self._open[-1].node:
                self._end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
