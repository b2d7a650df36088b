"""Tokenize an HTML page into tags and text runs, annotated with their enclosing context.

The scan takes linear time and accepts any markup: unclosed elements end with their parent, and
unmatched end tags are ignored.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

TEXT, LINK_TEXT = "#text", "#link"

# Elements that start a new block of text.
BLOCKS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with no end tag, and elements implicitly closed by a sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe toolbar""".split()
)
# A higher priority is a stronger signal that the element contains the main text.
_CONTENT_PRIORITIES = {"main": 1, "article": 2}
_CONTENT_ROLE = re.compile(
    r"""\srole\s*=\s*["']?(main|article)\b""", re.ASCII | re.IGNORECASE
)

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
      | [!?][^>]*+>?
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes like "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_CLASS_WORD = re.compile(r"(?<![a-z0-9])[a-z]++(?![0-9]+[a-z])|[A-Z][a-z]+|[A-Z]{2,}")


class Token(NamedTuple):
    """A tag, or a run of decoded ``text`` if ``name`` is ``TEXT`` or ``LINK_TEXT``.

    ``claim`` is the content priority: 2 inside an article element, else 1 inside a main element,
    else 0. ``furniture`` is the start offset of the innermost enclosing boilerplate element, if any.
    """

    name: str
    start: int
    claim: int
    furniture: int | None
    text: str = ""
    n_words: int = 0

    @property
    def is_furniture(self) -> bool:
        return self.furniture is not None


class _Element(NamedTuple):
    name: str
    block: str
    claim: int
    furniture: int | None


class _OpenElements:
    """The stack of currently open elements.

    ``wrappers`` holds the start offsets of content wrappers that only look like boilerplate.
    """

    def __init__(self, wrappers: Iterable[int] = ()):
        self.stack = [_Element("", "", 0, None)]
        self.counts = Counter()
        self.wrappers = set(wrappers)
        self.furniture_around: dict[int, int | None] = {}

    def open(self, name: str, attributes: str, start: int) -> _Element:
        is_block = name in BLOCKS and name != "br"
        block = self.stack[-1].block
        if is_block and (
            block == "p" or block == name and name in _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(block)

        parent = self.stack[-1]
        role = (
            role_match[1].lower()
            if (role_match := _CONTENT_ROLE.search(attributes))
            else name
        )
        priority = parent.claim
        boilerplate_start = parent.furniture
        if role in ("html", "body", "main"):
            boilerplate_start = None
        elif _is_boilerplate(name, attributes, priority, start in self.wrappers):
            self.furniture_around[start], boilerplate_start = boilerplate_start, start
        if boilerplate_start is None:
            priority = max(priority, _CONTENT_PRIORITIES.get(role, 0))
        element = _Element(
            name, name if is_block else parent.block, priority, boilerplate_start
        )
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self.stack.append(element)
            self.counts[name] += 1
        return element

    def close(self, name: str) -> _Element:
        element = self.stack[-1]
        target_count = max(self.counts[name] - 1, 0)
        while self.counts[name] > target_count:
            element = self.stack.pop()
            self.counts[element.name] -= 1
        return element


def tokenize_html(html: str) -> list[Token]:
    """Return the page's tag and text tokens, skipping comments, scripts, styles and the title."""
    elements = _OpenElements()
    tokens = _scan(html, elements)
    wrappers = list(_find_content_wrappers(tokens, elements.furniture_around))
    return _scan(html, _OpenElements(wrappers)) if wrappers else tokens


def _find_content_wrappers(
    tokens: list[Token], boilerplate_parents: dict[int, int | None]
) -> Iterator[int]:
    """Yield the start offsets of elements misclassified as boilerplate that contain the article.

    Some sites wrap the whole page in a form, or in an element with a class like "sidebar-left".
    This is detected when there is no h1 outside boilerplate, but such an element has an h1,
    paragraphs, and more words than the non-boilerplate text.
    """
    h1_containers = {token.furniture for token in tokens if token.name == "h1"}
    if None in h1_containers:
        return
    word_counts = Counter()
    for token in tokens:
        word_counts[token.furniture] += token.n_words * (token.name == TEXT)
    candidates = h1_containers & {
        token.furniture for token in tokens if token.name == "p"
    }
    wrapper = max([None, *sorted(candidates)], key=lambda start: word_counts[start])
    while wrapper is not None:
        yield wrapper
        wrapper = boilerplate_parents[wrapper]


def _scan(html: str, elements: _OpenElements) -> list[Token]:
    tokens, position = [], 0

    def add_text(end: int) -> None:
        text = unescape(html[position:end])
        parent = elements.stack[-1]
        name = LINK_TEXT if elements.counts["a"] else TEXT
        n_words = len(text.split())
        tokens.append(
            Token(name, position, parent.claim, parent.furniture, text, n_words)
        )

    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            add_text(markup.start())
        position = markup.end()
        if name := markup["name"]:
            name = name.lower()
            if markup["end"]:
                element = elements.close(name)
            else:
                element = elements.open(name, markup["attributes"], markup.start())
            tokens.append(Token(name, markup.start(), element.claim, element.furniture))
    if position < len(html):
        add_text(len(html))
    return tokens


def _is_boilerplate(
    name: str, attributes: str, priority: int, is_wrapper: bool
) -> bool:
    """Return whether an element is boilerplate, based on its tag and attributes.

    Headers are boilerplate, except inside an article or main element, where they hold the headline.
    """
    if (
        name in _BOILERPLATE_TAGS
        or name == "header"
        and not priority
        or name == "form"
        and not is_wrapper
    ):
        return True
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        value = value.strip("\"'")
        if attribute in ("class", "id", "role") and not is_wrapper:
            raw_words = _CLASS_WORD.findall(_DESCRIPTIVE_CLASS.sub("", value))
            words = {word.lower() for word in raw_words}
            if words & _BOILERPLATE_KEYWORDS or "header" in words and not priority:
                return True
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _INVISIBLE_STYLE.search(value)
        ):
            return True
    return False
