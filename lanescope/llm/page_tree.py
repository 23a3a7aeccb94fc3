"""Parse HTML into trees of block elements with text blocks as leaves. Accepts any string and runs in linear time."""

import html
import re

TEXT_TAG = "#text"

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered as part of the page's prose.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
# Maps a start tag to the open elements it implicitly closes. <p> is omitted because every block element closes it.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN_PATTERN = re.compile(
    r"""((?:[^<]++|<(?![a-z!?/]))++)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?((?:[^<]++|<(?!/\2[\s>]))*+)(?:<[^>]*+>?)?
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <!--.*?(?:-->|\Z)
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAMING_ATTRIBUTES = ("class", "role", "itemprop", "aria-label", "id")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error when converting very long digit strings to int, and no valid code point is that large.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


class PageTrees:
    """Columnar storage for the nodes of multiple pages: one list per property, in document order.

    For text nodes, ``texts`` holds the text with entities decoded and whitespace collapsed. ``names`` holds an
    element's identifying attributes, such as class, role and id.
    """

    def __init__(self):
        self.parents = []
        self.depths = []
        self.tags = []
        self.names = []
        self.texts = []
        self.link_chars = []
        self.controls: list[int] = []
        self.titles: list[str] = []

    def add(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


def parse_pages(pages: list[str]) -> PageTrees:
    """Build one tree per page, including empty pages. Skips text in scripts, styles, comments and hidden elements."""
    trees = PageTrees()
    for page in pages:
        _PageParser(trees).read(page)
    return trees


def _normalize_text(text: str) -> str:
    return " ".join(
        (
            html.unescape(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        ).split()
    )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join([values[name] for name in _NAMING_ATTRIBUTES if name in values])
    return names, "hidden" in values or (
        "style" in values and _HIDDEN_STYLE_PATTERN.search(values["style"]) is not None
    )


class _PageParser:
    def __init__(self, trees: PageTrees):
        self._trees = trees
        self._open = [trees.add(-1, "#page")]
        self._open_counts: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._inline_names = ""
        self._muted_tag, self._muted_counts = "", {}

    def read(self, page: str) -> None:
        title = ""
        for (
            text,
            raw_tag,
            raw_text,
            closing_slash,
            tag,
            attributes,
        ) in _TOKEN_PATTERN.findall(page):
            if self._muted_tag and self._stays_muted(tag.lower(), closing_slash):
                continue
            if text:
                self._pieces.append(text)
                self._link_chars += self._in_link and len(text)
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag.lower() == "title":
                title = title or _normalize_text(raw_text)
            elif raw_tag.lower() in CONTROL_TAGS:
                self._trees.controls.append(self._open[-1])
        self._end_block()
        self._trees.titles.append(title)

    def _stays_muted(self, tag: str, closing_slash: str) -> bool:
        """Return whether to skip this token. A skipped element ends at its end tag or, failing that, an ancestor's."""
        depth = self._muted_counts[tag] = self._muted_counts.get(tag, 0) + (
            -1 if closing_slash else 1
        )
        closes_ancestor = depth < 0 and bool(self._open_counts.get(tag))
        if closes_ancestor or (tag == self._muted_tag and depth == 0):
            self._muted_tag = ""
        return not closes_ancestor

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in CONTROL_TAGS:
            self._trees.controls.append(self._open[-1])
        if tag == "br":
            self._pieces.append(" ")
        elif is_hidden or tag in NON_TEXT_TAGS:
            if tag not in VOID_TAGS and not attributes.endswith("/"):
                self._muted_tag, self._muted_counts = tag, {tag: 1}
        elif tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            # Outside a paragraph, a named inline element at the start of a text block acts as that block's element.
            if (
                names
                and len(self._pieces) < 2
                and not "".join(self._pieces).strip()
                and not self._open_counts.get("p")
            ):
                self._inline_names = names
        else:
            self._end_block()
            implied_end_tags = IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._trees.tags[self._open[-1]]
            ) == "p" or current_tag in implied_end_tags:
                self._close()
            if tag not in VOID_TAGS:
                self._open.append(self._trees.add(self._open[-1], tag, names))
                self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
        elif self._open_counts.get(tag):
            self._end_block()
            self._in_link &= tag not in ("p", "li", "td", "nav")
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag = self._trees.tags[self._open.pop()]
        self._open_counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := _normalize_text("".join(self._pieces))):
            self._trees.add(
                self._open[-1],
                TEXT_TAG,
                self._inline_names,
                text,
                min(self._link_chars, len(text)),
            )
        self._pieces, self._link_chars, self._inline_names = [], 0, ""
