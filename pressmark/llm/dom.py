"""Parse an HTML page into a tree of block elements with text blocks as leaves. Any string is accepted."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Bit flags for node roles.
ROLES = (
    TEXT,
    PARAGRAPH,
    HEADING,
    TITLE,
    ITEM,
    LANDMARK,
    CONTENT_NAME,
    FURNITURE,
    HEADER,
    CONTROL,
    DIVISION,
    SECTION,
    FURNITURE_NAME,
    DOUBTFUL_NAME,
) = [1 << bit for bit in range(14)]

BLOCK_ROLES = {
    **dict.fromkeys(
        "html body blockquote center ul ol dl table thead tbody tfoot tr figure".split(),
        0,
    ),
    **dict.fromkeys(
        "figcaption caption details summary fieldset legend hgroup address".split(), 0
    ),
    **dict.fromkeys(["p", "pre"], PARAGRAPH),
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], HEADING),
    **dict.fromkeys(["li", "dt", "dd", "td", "th"], ITEM),
    **dict.fromkeys(["article", "main"], LANDMARK),
    **dict.fromkeys(["nav", "footer", "aside", "form", "menu", "dialog"], FURNITURE),
    "div": DIVISION,
    "section": SECTION,
    "h1": HEADING | TITLE,
    "header": HEADER,
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset(["input", "button", "select", "textarea"])
# Elements whose contents are not page text. Raw text elements extend to the end of the page if unclosed, and nestable
# elements can contain another of the same type. The mapping holds the tag pattern for every non-rendered element.
RAW_TEXT_TAGS = ("script", "style", "title", "textarea")
NESTABLE_TAGS = ("template", "svg", "object")
NON_RENDERED_TAG_PATTERNS = {
    name: re.compile(
        rf"<({'/?' if name in NESTABLE_TAGS else '/'}){name}(?![^\s/>])([^>]*+)>?",
        re.IGNORECASE,
    )
    for name in (
        *RAW_TEXT_TAGS,
        *NESTABLE_TAGS,
        *"audio button canvas datalist iframe noembed noscript select video".split(),
    )
}
# For each start tag: the elements it implicitly closes (besides <p>), and the scope boundaries that protect outer ones.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
# Words in class, id and role attributes that indicate main content or boilerplate.
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr legal login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended related replies
    reply respond share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
# Words that only describe an element's position or structure. Next to any other word, as in "side-effects", a
# boilerplate word may just be part of the page's topic.
NEUTRAL_WORDS = CONTENT_WORDS | frozenset(
    """area bar block bottom box buttons container form inline inner item items js left links list posts right section
    site slot top unit wrap wrapper""".split()
)
HEADER_WORDS = frozenset(["head", "header"])
# A name such as "has-sidebar" describes the layout around an element, not the element itself.
LAYOUT_NAME = re.compile(
    r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*|[-_](?:with|no)[-_]\S*"
)

MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A trailing slash in an unquoted attribute value is part of the value.
SELF_CLOSED = re.compile(r"""(?:\A|[\s"'])\w*+/\Z""")
# Python rejects very long integer strings. Eight significant digits already exceed the maximum Unicode code point.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN = -1


class Tree(NamedTuple):
    """Nodes in document order, root first. ``linked`` is the number of characters inside links in each text block."""

    parent: list[int]
    depth: list[int]
    role: list[int]
    text: list[str]
    linked: list[int]


def tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in NAME_WORD.findall(name)}


def _infer_role(tag_name: str, attributes: str) -> int:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or INVISIBLE_STYLE.search(attrs.get("style", ""))
    ):
        return HIDDEN
    # A heading's id is usually a link anchor generated from its text.
    if (
        BLOCK_ROLES.get(tag_name, 0) & HEADING
        and attrs.get("id") not in BOILERPLATE_WORDS
    ):
        attrs.pop("id", None)
    names = LAYOUT_NAME.sub(
        " ",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    words = tokenize_name(names)
    if words & BOILERPLATE_WORDS:
        token_sets = (tokenize_name(name) - NEUTRAL_WORDS for name in names.split())
        return (
            FURNITURE_NAME
            if any(tokens and tokens <= BOILERPLATE_WORDS for tokens in token_sets)
            else DOUBTFUL_NAME
        )
    if words & HEADER_WORDS:
        return HEADER
    return (
        LANDMARK
        if attrs.get("role") in ("main", "article")
        else CONTENT_NAME if words & CONTENT_WORDS else 0
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree = Tree([-1], [0], [0], [""], [0])
        self.open: list[tuple[str, int]] = [("", 0)]
        self.places: dict[str, list[int]] = {}
        self.plain: Counter[tuple[str, int]] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.after_break = False

    def add_node(self, role: int, text: str = "", link_chars: int = 0) -> int:
        parent = self.open[-1][1]
        if HIDDEN in (parent, role):
            return HIDDEN
        for column, value in zip(
            self.tree, (parent, len(self.open), role, text, link_chars)
        ):
            column.append(value)
        return len(self.tree.parent) - 1

    def add_text(self, raw: str) -> None:
        self.pieces.append(
            html.unescape(LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self.after_break &= raw.isspace()
        if self.in_link:
            self.linked += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.add_node(TEXT, text, min(self.linked, len(text)))
            self.pieces, self.linked = [], 0

    def innermost(self, *names: str) -> int:
        return max(
            (self.places[name][-1] for name in names if self.places.get(name)),
            default=0,
        )

    def close_from(self, depth: int) -> None:
        self.end_block()
        while len(self.open) > depth:
            name, _ = self.open.pop()
            self.places[name].pop()
            self.in_link &= not BLOCK_ROLES.get(name, 0) & (
                PARAGRAPH | ITEM | FURNITURE
            )

    def start(self, name: str, attributes: str) -> None:
        if name in VOID_TAGS:
            if name == "hr" or (name == "br" and self.after_break):
                self.end_block()
            elif name == "br":
                self.pieces.append(" ")
            self.after_break = name == "br"
            return
        role = (
            _infer_role(name, attributes)
            if attributes and name not in ("html", "body")
            else 0
        )
        self.in_link |= name == "a" and "href" in attributes.lower()
        if name in BLOCK_ROLES:
            tags_to_close, scope_tags = IMPLIED_END_TAGS.get(name, ((), ()))
            if tags_to_close and (
                depth := self.innermost(*tags_to_close)
            ) > self.innermost(*scope_tags):
                self.close_from(depth)
            if self.places.get("p"):
                self.close_from(self.places["p"][-1])
        elif role != HIDDEN and (
            role != FURNITURE_NAME
            or self.innermost("pre")
            or any(map(str.strip, self.pieces))
        ):
            # An inline element becomes a node only if it is hidden, or is boilerplate starting a block outside <pre>.
            self.plain[name, len(self.open)] += 1
            return
        if name in BLOCK_ROLES or role != HIDDEN:
            self.end_block()
        node = self.add_node(role | BLOCK_ROLES.get(name, 0))
        self.places.setdefault(name, []).append(len(self.open))
        self.open.append((name, node))
        self.plain[name, len(self.open)] = 0

    def end(self, name: str) -> None:
        self.in_link &= name != "a"
        if name == "br":
            self.start(name, "")
        elif name in BLOCK_ROLES:
            self.close_from(self.innermost(name) or len(self.open))
        elif self.plain[name, len(self.open)]:
            self.plain[name, len(self.open)] -= 1
        elif self.open[-1] == (name, HIDDEN):
            self.open.pop()
            self.places[name].pop()
        elif depth := self.innermost(name):
            self.close_from(depth)


def _find_non_rendered_end(page: str, position: int, name: str) -> int | None:
    """Return the end offset of the non-rendered element open at ``position``, or None if it is never closed."""
    depth = 1
    for tag in NON_RENDERED_TAG_PATTERNS[name].finditer(page, position):
        if tag[1]:
            depth -= 1
        elif not SELF_CLOSED.search(tag[2]):
            depth += 1
        if not depth:
            return tag.end()
    return None


def parse(page: str) -> Tree:
    """Parse a page into a tree, decoding character references and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while position < len(page):
        tag = MARKUP.search(page, position)
        text = page[position : tag.start() if tag else None]
        if text and builder.open[-1][1] != HIDDEN:
            builder.add_text(text)
        if not tag:
            break
        position, (is_end_tag, name, attributes) = tag.end(), tag.groups("")
        name = name.lower()
        if is_end_tag:
            builder.end(name)
            continue
        if name in CONTROL_TAGS:
            builder.add_node(CONTROL)
        if name not in NON_RENDERED_TAG_PATTERNS:
            if name:
                builder.start(name, attributes)
        elif not SELF_CLOSED.search(attributes) and name not in unclosed_tags:
            if end := _find_non_rendered_end(page, position, name):
                position = end
            elif name in RAW_TEXT_TAGS:
                break
            else:
                unclosed_tags.add(name)
    builder.end_block()
    return builder.tree
