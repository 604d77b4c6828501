"""Lenient HTML parser that extracts text blocks and drops boilerplate identified by the markup."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

PAGE, MAIN, ARTICLE = range(3)
# Prefix for tag tokens. It counts as whitespace, so it cannot occur inside a word.
TAG_MARKER = "\x1f"

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | [!?][^>]*+>?
            | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>
              .*?(?:</(?P=raw)\s*>|\Z)
            | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
        )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Element names and roles from the HTML and ARIA standards.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_CONTAINER_TAGS = set(
    "article aside body div footer form header html main nav section td".split()
)
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_HEADING_LEVELS} | set(
    """address blockquote br caption center dd details dialog dl dt fieldset figcaption figure
    hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. Other block tags close an open paragraph.
_IMPLIED_END_TAGS = {
    "br": (),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
# Keywords in class names and ids that indicate boilerplate or article content, respectively.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sidebar social sponsor sponsored
    subscribe widget""".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MODIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}

_LINK_DENSITY_THRESHOLD = 2 / 3
# Minimum text length for treating a container as the article despite conflicting signals.
MIN_ARTICLE_CHARS = 200


class Element:
    """An open HTML element and the state it inherits from its ancestors."""

    __slots__ = (
        "name parent depth block container path zone heading link code in_story aside suspect"
    ).split()

    def __init__(self, name: str, classes: str, parent: Element | None) -> None:
        self.name, self.parent = name, parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if name in _BLOCK_TAGS else parent.block
        self.container = self if name in _CONTAINER_TAGS else parent.container
        self.path = hash((parent.path, name, classes)) if parent else 0
        self.zone = parent.zone if parent else PAGE
        self.heading = _HEADING_LEVELS.get(name) or (parent.heading if parent else 0)
        self.link = name == "a" or (parent and parent.link)
        self.code = name in ("code", "pre") or (parent and parent.code)
        self.in_story = parent and parent.in_story
        self.aside = parent and parent.aside
        # The nearest element that looks like boilerplate by name but may wrap the whole article.
        self.suspect = parent and parent.suspect


class Block(NamedTuple):
    """A text block and the `tags` that precede it.

    `shared_depth` is the depth of the lowest common ancestor with the previous block.
    """

    tags: list[str]
    text: str
    link_share: float
    element: Element
    shared_depth: int


class Page(NamedTuple):
    """Candidate article blocks, whether they are marked up as an article, and the trailing tags."""

    blocks: list[Block]
    is_marked: bool
    tags: list[str]


def parse(source: str) -> Page:
    parser, position = _PageParser(), 0
    for tag in _MARKUP_PATTERN.finditer(source):
        if position < tag.start():
            parser.text(source[position : tag.start()])
        position = tag.end()
        _, is_end, name, attributes = tag.groups()
        if is_end:
            parser.end(name.lower())
        elif name:
            parser.start(name.lower(), attributes)
    parser.text(source[position:])
    return parser.page()


class _PageParser:
    def __init__(self) -> None:
        self._open = [Element("html", "", None)]
        self._open_by_name: dict[str, list[Element]] = defaultdict(list)
        self._wrappers: set[Element | None] = {None}
        self._blocks: list[Block] = []
        self._tags: list[str] = []
        self._pieces: list[str] = []
        self._linked = self._shared_depth = 0

    def text(self, fragment: str) -> None:
        element = self._open[-1]
        if not element.aside:
            fragment = _decode_entities(fragment) if "&" in fragment else fragment
            self._pieces.append(fragment)
            self._linked += len(fragment.strip()) if element.link else 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while (block := self._open[-1].block).name in _IMPLIED_END_TAGS.get(
                name, ("p",)
            ):
                self._close(block)
        parent = self._open[-1]
        attr_map = _parse_relevant_attributes(attributes)
        classes = attr_map.get("class", "")
        if not parent.aside:
            label = (
                ".".join([name, *_NAME_WORD_PATTERN.findall(classes)])
                if classes
                else name
            )
            self._tags.append(TAG_MARKER + label)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            element = Element(name, classes, parent)
            self._judge(element, attr_map)
            self._open.append(element)
            self._open_by_name[name].append(element)

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        candidates = self._open_by_name[name]
        # A misnested inline end tag does not close blocks opened after its start tag.
        if candidates and (
            name in _BLOCK_TAGS or candidates[-1].block is self._open[-1].block
        ):
            self._close(candidates[-1])
        if not self._open[-1].aside:
            self._tags.append(f"{TAG_MARKER}/{name}")

    def page(self) -> Page:
        self._end_block()
        blocks = self._without_suspects()
        # Skip a marked zone that has no headline and little of the text, as it is only a teaser.
        for zone in (ARTICLE, MAIN, PAGE):
            zone_blocks = keep(blocks, [block.element.zone >= zone for block in blocks])
            if any(block.element.heading == 1 for block in zone_blocks):
                break
            if zone_blocks and 3 * _non_link_text_length(
                zone_blocks
            ) >= _non_link_text_length(blocks):
                break
        if zone != ARTICLE:
            is_content = [
                b.link_share < _LINK_DENSITY_THRESHOLD or b.element.heading == 1
                for b in zone_blocks
            ]
            zone_blocks = keep(zone_blocks, is_content)
        return Page(zone_blocks, zone == ARTICLE, self._tags)

    def _judge(self, element: Element, attr_map: dict[str, str]) -> None:
        name = element.name
        role = attr_map.get("role", "").lower()
        words = _extract_class_and_id_words(element, attr_map) if attr_map else set()
        element.in_story = element.in_story or not _ARTICLE_WORDS.isdisjoint(words)
        is_page_level = element.zone == PAGE and not element.in_story
        if (
            name in _BOILERPLATE_TAGS
            or (name == "header" and is_page_level)
            or (attr_map and (role in _BOILERPLATE_ROLES or _is_hidden(attr_map)))
        ):
            element.aside = True
        elif "main" in (name, role):
            # Apparent boilerplate around the main content is either a wrapper or an unclosed tag.
            element.zone, element.aside = max(element.zone, MAIN), False
            self._wrappers.add(element.suspect)
        elif (
            name == "form"
            or words & _BOILERPLATE_WORDS
            or ("header" in words and is_page_level)
        ):
            if name in _CONTAINER_TAGS:
                element.suspect = element
            else:
                element.aside = True
        if "article" in (name, role) or attr_map.get("itemprop") == "articleBody":
            element.zone = ARTICLE

    def _close(self, element: Element) -> None:
        while len(self._open) > element.depth:
            self._open_by_name[self._open.pop().name].pop()
        self._shared_depth = min(self._shared_depth, element.depth - 1)

    def _end_block(self) -> None:
        if self._pieces:
            element = self._open[-1].block
            if text := " ".join("".join(self._pieces).split()):
                link_density = self._linked / len(text)
                self._blocks.append(
                    Block(self._tags, text, link_density, element, self._shared_depth)
                )
                self._tags, self._shared_depth = [], element.depth
            self._pieces, self._linked = [], 0

    def _without_suspects(self) -> list[Block]:
        """Drop blocks in suspected boilerplate containers, except for article wrappers.

        A container with the only headline and most of the text also counts as a wrapper.
        """
        headline_suspects = {
            block.element.suspect
            for block in self._blocks
            if block.element.heading == 1
        }
        wrappers = self._wrappers
        if headline_suspects and headline_suspects.isdisjoint(wrappers):
            char_counts: Counter[Element | None] = Counter()
            for block in self._blocks:
                char_counts[block.element.suspect] += len(block.text)
            threshold = max(char_counts.total() / 2, MIN_ARTICLE_CHARS)
            wrappers = wrappers | {
                suspect
                for suspect in headline_suspects
                if char_counts[suspect] > threshold
            }
        return keep(
            self._blocks, [block.element.suspect in wrappers for block in self._blocks]
        )


def keep(blocks: list[Block], mask: list[bool]) -> list[Block]:
    """Filter blocks by `mask`, updating `shared_depth` relative to the previous retained block."""
    if all(mask):
        return blocks
    selected, depths = [], []
    for block, is_selected in zip(blocks, mask):
        depths.append(block.shared_depth)
        if is_selected:
            selected.append(block._replace(shared_depth=min(depths)))
            depths = []
    return selected


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed any code point.
    """
    return html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))


def _non_link_text_length(blocks: list[Block]) -> float:
    return sum(len(block.text) * max(0, 1 - block.link_share) for block in blocks)


def _parse_relevant_attributes(attributes: str) -> dict[str, str]:
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return {}
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _is_hidden(attr_map: dict[str, str]) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
    )


def _extract_class_and_id_words(element: Element, attr_map: dict[str, str]) -> set[str]:
    """Return the words in an element's classes and id that describe its purpose.

    Heading ids are ignored because they only repeat the heading text. Code listings are ignored
    because their "comment" classes refer to source comments.
    """
    if element.code or element.name in ("body", "html"):
        return set()
    names = [
        *attr_map.get("class", "").split(),
        "" if element.heading else attr_map.get("id", ""),
    ]
    word_lists = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word for words in word_lists for word in words if words[0] not in _MODIFIERS
    }
