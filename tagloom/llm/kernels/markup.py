"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML elements grouped by how browsers render them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
BLOCKS = TEXT_BLOCKS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "search section".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Start tag -> (open tags it implicitly closes, tags that limit the scope of that rule).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, roles and class/id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup related replies reply share sharing sidebar signup social subscribe toolbar "
    "topbar".split()
)
MAIN_CONTENT_WORDS = frozenset("article content entry main post story".split())

_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Path:
    """A path of nested block elements, each identified by tag, role and class/id words."""

    parent: "Path | None"
    tag: str
    role: str = ""
    words: frozenset[str] = frozenset()


class Block(NamedTuple):
    """A run of text between block boundaries.

    ``box`` is the id of the nearest enclosing block element that is not in ``TEXT_BLOCKS``.
    """

    path: Path
    box: int
    text: str
    n_link_chars: int


class _Element(NamedTuple):
    tag: str
    path: Path
    box: int
    unseen: bool
    in_link: bool


def _extract_name_words(attributes: dict) -> frozenset[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(_STATE_PREFIXES)
    )
    return frozenset(map(str.lower, _NAME_WORD.findall(filtered_names)))


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    """Collects text blocks while tracking open elements and handling omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.paths: dict[tuple, Path] = {(): Path(None, "")}
        self.blocks: list[Block] = []
        self._open = [_Element("", self.paths[()], 0, False, False)]
        self._box_numbers = count(1)
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in BLOCKS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block:
            self._close_implied(("p",), ("button", "object", "template"))
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close_implied(*_IMPLICIT_CLOSE_RULES[tag])
        _, path, box_id, is_hidden, in_link = self._open[-1]
        attributes = dict(attrs)
        words = (
            _extract_name_words(attributes)
            if attributes and tag not in HEADINGS
            else frozenset()
        )
        if is_block:
            key = path, tag, attributes.get("role") or "", words
            path = self.paths.get(key) or self.paths.setdefault(key, Path(*key))
            box_id = box_id if tag in TEXT_BLOCKS else next(self._box_numbers)
        elif words & ADVERT_WORDS:
            is_hidden = True
        is_hidden = is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        in_link = "href" in attributes if tag == "a" else in_link
        self._depths[tag].append(len(self._open))
        self._open.append(_Element(tag, path, box_id, is_hidden, in_link))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if depth := self._innermost((tag,)):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._n_link_chars += len(data.strip()) * element.in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            n_link_chars = min(self._n_link_chars, len(text))
            self.blocks.append(Block(element.path, element.box, text, n_link_chars))
        self._parts, self._n_link_chars = [], 0

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_implied(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        if self._open[depth - 1].path is not self._open[-1].path:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def parse_blocks(html: str) -> tuple[list[Path], list[Block]]:
    """Return a page's tag paths (parents first) and its visible blocks in document order."""
    parser = _BlockParser()
    # The appended tag flushes trailing text. As in browsers, an unterminated tag or comment
    # consumes the remaining input; ``close`` would rescan it from every ``<``, in quadratic time.
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html) + "<br>")
    parser.end_block()
    return list(parser.paths.values()), parser.blocks
