"""Parse an HTML page into text blocks and the hashed DOM subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# HTML tags grouped by parsing and rendering behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header
    masthead menu nav navbar navigation newsletter notice popup promo related share sidebar sponsored""".split()
)
# Class names for an article's lead paragraph, which often sits just outside the article element.
_LEAD_NAMES = frozenset("lead lede standfirst".split())

# Layout containers, as opposed to text content elements.
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset("center div section table td".split())


@dataclass
class Outline:
    """A parsed page: ordered text `blocks`, `subtrees`, a main text hash (`signature`) and layout hashes (`layouts`).

    Each block is (text, is marked as boilerplate, is outside the declared main content).
    Each subtree is (hash, first block index, exclusive end block index, is outside the declared main content).
    """

    blocks: list[tuple[str, bool, bool]]
    subtrees: list[tuple[int, int, int, bool]]
    signature: int
    layouts: list[int | None]


@dataclass(slots=True)
class _Element:
    tag: str
    place: int
    unseen: bool = False
    furniture: bool = False
    declares_main: bool = False
    first: int = 0
    lead: bool = False
    end: int = 0
    parts: list[str | int] = field(default_factory=list)
    wording: int = 0


def parse_outline(html: str) -> Outline:
    """Parse a page into an `Outline`, tolerating malformed HTML.

    Subtrees outside the declared main content are hashed by DOM path only (tags and classes from the root), because
    templates fill the same slot with varying menus and ads. All other subtrees are hashed by content.
    """
    parser = _OutlineParser()
    # Truncate numeric character references: eight digits exceed any code point, and int() rejects thousands of digits.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    texts, elements = parser.texts, parser.elements

    main = _find_main_content(elements, texts)
    main_counts = _cumulative_block_counts(main, len(texts))
    leads = [element for element in elements if element.lead]
    main_or_lead_counts = (
        _cumulative_block_counts(main + leads, len(texts)) if leads else main_counts
    )

    def is_outside_main(start: int, end: int) -> bool:
        return bool(main) and main_or_lead_counts[start] == main_or_lead_counts[end]

    def wraps_main(element: _Element) -> bool:
        return (
            main_counts[element.end] - main_counts[element.first] == main_counts[-1] > 0
        )

    boilerplate_counts = _cumulative_block_counts(
        [el for el in elements if el.furniture and not wraps_main(el)], len(texts)
    )
    blocks = [
        (
            text,
            boilerplate_counts[i] < boilerplate_counts[i + 1],
            is_outside_main(i, i + 1),
        )
        for i, text in enumerate(texts)
    ]
    subtrees = []
    for element in elements:
        outside_main = is_outside_main(element.first, element.end)
        subtrees.append(
            (
                element.place if outside_main else element.wording,
                element.first,
                element.end,
                outside_main,
            )
        )
    signature = _hash(
        *(text for text, *exclusion_flags in blocks if not any(exclusion_flags))
    )
    return Outline(
        blocks,
        subtrees,
        signature,
        _layouts(elements, texts, parser.language, bool(main)),
    )


def _layouts(
    elements: list[_Element], texts: list[str], language: str, has_main: bool
) -> list[int | None]:
    """Return two hashes for grouping pages by layout.

    The first covers the declared language and the page's leading containers. The second distinguishes layouts with
    identical markup by the content of the header and footer containers. It is None unless the page has both and
    declares no main content, so that variants of a plain text page are not mistaken for a shared layout.
    """
    containers = [element for element in elements if element.tag in _CONTAINER_TAGS]
    leading = [element for element in containers if element.first == 0]
    trailing = [element for element in containers if element.end == len(texts)]
    use_header_footer = (
        not has_main and leading and trailing and leading[0].end < trailing[0].first
    )
    header_footer_hash = (
        _hash(leading[0].wording, trailing[0].wording) if use_header_footer else None
    )
    return [
        _hash(language, *(element.place for element in leading)),
        header_footer_hash,
    ]


def _find_main_content(elements: list[_Element], texts: list[str]) -> list[_Element]:
    """Return the article elements, falling back to the main element.

    An element inside boilerplate qualifies only if it contains most of the page's text.
    """
    candidates = []
    in_boilerplate = []
    boilerplate_start = len(texts)
    for element in reversed(elements):
        if element.declares_main:
            (
                in_boilerplate
                if element.furniture or element.first >= boilerplate_start
                else candidates
            ).append(element)
        if element.furniture:
            boilerplate_start = min(boilerplate_start, element.first)
    if not candidates and in_boilerplate:
        largest = max(in_boilerplate, key=lambda element: element.end - element.first)
        if 2 * sum(map(len, texts[largest.first : largest.end])) > sum(map(len, texts)):
            return [largest]
    return [element for element in candidates if element.tag == "article"] or candidates


def _cumulative_block_counts(elements: list[_Element], num_blocks: int) -> list[int]:
    """Return prefix sums of the blocks covered by any of `elements`, for positions 0 through `num_blocks`."""
    depth_deltas = Counter(element.first for element in elements)
    depth_deltas.subtract(element.end for element in elements)
    prefix_sums, depth = [0], 0
    for i in range(num_blocks):
        depth += depth_deltas.get(i, 0)
        prefix_sums.append(prefix_sums[-1] + (depth > 0))
    return prefix_sums


def _tokenize_class_names(class_names: str) -> list[str]:
    """Split class names into tokens, skipping classes like `has-sidebar` that describe the page, not the element."""
    return re.findall(
        "[a-z]+", re.sub(r"(?<!\S)(?:has|with|no|tag|category)-\S*", "", class_names)
    )


def _hash(*parts: str | int) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode()) - (1 << 63)


class _OutlineParser(HTMLParser):
    """Collects block `texts` and the non-empty block `elements`, the latter in post-order."""

    def __init__(self):
        super().__init__()
        self.texts: list[str] = []
        self.elements: list[_Element] = []
        self.language = ""
        self._open = [_Element("", 0)]
        self._open_tags = Counter()
        self._pending = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        attributes = {name: (value or "").lower() for name, value in attrs}
        if tag == "html":
            self.language = attributes.get("lang", self.language)
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        is_ignored = is_hidden or tag in _IGNORED_TAGS or self._open[-1].unseen
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or not (is_ignored or tag in _BLOCK_TAGS)
        ):
            return
        # A heading's id is usually a slug of its text, so it says nothing about the element's purpose.
        name_attrs = ("class",) if tag in _HEADING_TAGS else ("class", "id")
        tokens = (
            _tokenize_class_names(
                " ".join(attributes.get(name, "") for name in name_attrs)
            )
            if attributes
            else []
        )
        role = attributes.get("role")
        boilerplate_markers = _BOILERPLATE_NAMES.intersection(
            tokens
        ) | _BOILERPLATE_TAGS.intersection([tag])
        if self._open_tags["article"] or self._open_tags["main"]:
            # A header inside an article contains its title, so it is not boilerplate.
            boilerplate_markers -= {"header"}
        is_boilerplate = bool(boilerplate_markers) or role in _BOILERPLATE_ROLES
        declares_main = tag in ("article", "main") or role == "main"
        path_hash = _hash(self._open[-1].place, tag, *tokens)
        is_lead = tag == "p" and not _LEAD_NAMES.isdisjoint(tokens)
        self._open.append(
            _Element(
                tag,
                path_hash,
                is_ignored,
                is_boilerplate,
                declares_main,
                len(self.texts),
                is_lead,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pending.append(data)

    def parse_marked_section(self, i, report=1):
        # The base class raises on an unrecognized `<![` section. Treat it as a comment, as browsers do.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _end_block(self):
        if self._pending and not self._open[-1].unseen:
            if text := " ".join("".join(self._pending).split()):
                self.texts.append(text)
                self._open[-1].parts.append(text)
            self._pending.clear()

    def _close(self) -> _Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.parts:
            element.end, element.wording = len(self.texts), _hash(
                element.tag, *element.parts
            )
            self._open[-1].parts.append(element.wording)
            self.elements.append(element)
        return element
