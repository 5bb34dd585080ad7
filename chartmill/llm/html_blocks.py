"""Split an HTML page into text blocks and score the elements that contain them."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Tag categories: void elements, elements whose content is skipped, inline elements that continue
# a block, block elements too small to be the article, and boilerplate elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas dialog iframe noscript object script select style svg template textarea "
    "title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre summary tbody tfoot th thead tr "
    "ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())

# Keywords in a class, id or role that indicate boilerplate, a post or story, and the main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus foot footer gdpr header masthead menu menubar modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_TEXT_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _TEXT_WORDS.union("body content main text".split())

# Modifiers describe an element's state or topic rather than its purpose. They can be whole class
# names or suffixes, as in "page-with-sidebar".
_MODIFIER_PREFIX_PATTERN = re.compile(
    "(?:has|with|without|no|is|tag|category|author)[-_]"
)
_MODIFIER_SUFFIX_PATTERN = re.compile(r"[-_](?:has|with|without|no)[-_]\S*")
_SERIAL_PATTERN = re.compile(
    "(?<![0-9A-Za-z])(?:[0-9a-f]{6,}|[0-9]+)(?![0-9A-Za-z])|[0-9]{3,}"
)

# Maps an open element to the start tags that implicitly close it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_SCORE_PROPAGATION_FACTOR = 0.5
_BOILERPLATE_FACTOR = 0.01
_ARTICLE_FACTOR = 1.5
_MENU_LINK_DENSITY = 0.75
_MAX_CONTAINER_DEPTH = 64


def parse_page(html: str) -> dict:
    """Return the page's ``blocks`` in order and its ``containers``, each a range of blocks.

    Both have a ``furniture`` field with their boilerplate depth: the number of enclosing menus,
    adverts and similar elements.
    """
    parser = _BlockParser()
    # Truncate numeric character references to avoid Python's integer conversion limit. Eight
    # digits already exceed the Unicode range.
    parser.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    return {"blocks": parser.blocks, "containers": parser.containers}


class _Element:
    """An open HTML element and its accumulated text statistics and scores."""

    chars = link_chars = links = 0
    own = nested = best = 0.0
    has_title = False

    def __init__(
        self, tag: str, attributes: dict, parent: _Element | None, first: int
    ) -> None:
        self.tag = tag
        self.first = first
        self.classes = attributes.get("class")
        if tag in _HEADING_TAGS:
            # Ignore heading ids, which are derived from the heading text, as in "side-effects".
            attributes.pop("id", None)
        names, keywords = _extract_names_and_keywords(attributes)
        self.is_article = tag in ("article", "main") or not keywords.isdisjoint(
            _ARTICLE_WORDS
        )
        self.is_named = bool(names) or self.is_article
        self.is_header = tag == "header" or keywords & _BOILERPLATE_WORDS == {"header"}
        self.names_a_text = not keywords.isdisjoint(_TEXT_WORDS)
        self.path, self.depth, self.furniture = "/", 0, 0
        self.unread = self.in_link = self.in_code = False
        self.is_container = parent is None
        if parent is None:
            return
        self.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.in_code = parent.in_code or tag in ("pre", "code")
        is_boilerplate = tag in _BOILERPLATE_TAGS or not (
            self.in_code or keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        self.furniture = parent.furniture + is_boilerplate
        self.unread = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        self.unread |= is_boilerplate and tag in _INLINE_TAGS
        self.path, self.depth = parent.path, parent.depth
        if (
            tag not in _INLINE_TAGS
            and tag not in _PARAGRAPH_TAGS
            and parent.depth < _MAX_CONTAINER_DEPTH
        ):
            self.is_container = True
            self.depth = parent.depth + 1
            self.path += ".".join([tag, *names])[:60] + "/"


def _extract_names_and_keywords(attributes: dict) -> tuple[list[str], set[str]]:
    """Return normalised classes (or the id, if none) and lowercase class, id and role keywords.

    Normalisation replaces serial numbers and hashes, as in ``post-123``, with ``*``.
    """
    if not attributes:
        return [], set()
    classes, ids, roles = (
        [
            name
            for name in (attributes.get(key) or "").split()
            if not _MODIFIER_PREFIX_PATTERN.match(name)
        ]
        for key in ("class", "id", "role")
    )
    base_names = _MODIFIER_SUFFIX_PATTERN.sub("", " ".join(classes + ids + roles))
    keywords = re.findall("[A-Z]?[a-z]+|[A-Z]+", _SERIAL_PATTERN.sub("", base_names))
    normalized_names = {_SERIAL_PATTERN.sub("*", name) for name in classes or ids}
    return sorted(normalized_names), {word.lower() for word in keywords}


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _BlockParser(HTMLParser):
    """An HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[dict] = []
        self.containers: list[dict] = []
        self._open = [_Element("", {}, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._holders = self._open[:]
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].unread:
                self._end_block()
            return
        starts_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if starts_block and not (
            self._open[-1].unread and not self._holders[-1].unread
        ):
            self._end_block()
            while (
                open_tag := self._holders[-1].tag
            ) == "p" or tag in _IMPLIED_END_TAGS.get(open_tag, ()):
                self.handle_endtag(open_tag)
        else:
            starts_block = False
        self._open.append(_Element(tag, dict(attrs), self._open[-1], len(self.blocks)))
        self._open_tags[tag] += 1
        if tag == "h1" and self._heads_article(self._open[-2]):
            # In an article's header, the title is content and everything else is boilerplate.
            self._open[-1].furniture -= 1
        if starts_block:
            self._holders.append(self._open[-1])
        elif tag == "a":
            self._holders[-1].links += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_last().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_last()

    def _heads_article(self, element: _Element) -> bool:
        belongs_to_article = element.names_a_text or self._open_tags["article"] > 0
        return element.is_header and belongs_to_article and not element.in_code

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._holders[-1]
            title_path = element.path if element.tag == "h1" else None
            self.blocks.append(
                {"text": text, "furniture": element.furniture, "title_of": title_path}
            )
            element.chars += len(text)
            element.link_chars += self._link_chars
            element.own += max(len(text) - self._link_chars, 1)
        self._parts, self._link_chars = [], 0

    def _close_last(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._holders[-1]:
            self._end_block()
            self._holders.pop()
            if len(self.blocks) > element.first or element.is_named:
                self._sum_up(element)
        return element

    def _may_be_article(self, element: _Element) -> bool:
        """Return False for boilerplate, unless it is a form wrapping the page or is mislabelled."""
        if element.tag in _BOILERPLATE_TAGS:
            return element.tag == "form" and element.has_title
        has_article_marker = element.has_title or element.tag in ("article", "main")
        return has_article_marker or element.furniture == self._open_tags["form"]

    def _sum_up(self, element: _Element) -> None:
        """Record a candidate container and propagate the element's counts and score to its parent.

        Containers propagate half their score. A named container is recorded even when empty,
        because other pages on the same host may use it for their articles.
        """
        may_be_menu = element.links > 1 or (
            element.tag == "div" and not element.has_title
        )
        if may_be_menu and element.link_chars > _MENU_LINK_DENSITY * element.chars:
            element.furniture += 1
            for block in self.blocks[element.first :]:
                block["furniture"] += 1
        num_blocks = len(self.blocks) - element.first
        is_candidate = element.is_container and (element.chars or element.is_named)
        if is_candidate and self._may_be_article(element):
            self._note_container(element, num_blocks)
        if (
            self._holders
            and (parent := self._holders[-1]).furniture == element.furniture
        ):
            score = (element.own + element.nested) * (
                _SCORE_PROPAGATION_FACTOR if element.is_container else 1
            )
            if element.is_container and num_blocks > 1:
                parent.nested += score
            else:
                parent.own += score
            parent.best = max(parent.best, element.best)
            parent.has_title |= element.tag == "h1" and num_blocks > 0
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links

    def _note_container(self, element: _Element, num_blocks: int) -> None:
        """Score a container and append it to ``containers``.

        A title or article keyword boosts the container's direct paragraphs, but not nested ones.
        Containers with the same path and ``kin`` key are parts of one text. They share that key if
        their classes are identical, or if they are sections or single paragraphs of one parent.
        """
        score = element.own * _ARTICLE_FACTOR ** (
            element.is_article + element.has_title
        )
        is_nonempty_article = element.tag == "article" and element.chars
        score = max(
            score + element.nested, element.best + 1 if is_nonempty_article else 0
        )
        element.best = max(element.best, score)
        is_paragraph = element.tag == "div" and num_blocks == 1 and element.depth > 1
        is_fragment = is_paragraph or element.tag == "section"
        position_key = (
            f"in {self._holders[-1].first}" if is_fragment else f"at {element.first}"
        )
        self.containers.append(
            {
                "path": element.path,
                "kin": element.classes or position_key,
                "score": score * _BOILERPLATE_FACTOR**element.furniture,
                "furniture": element.furniture,
                "first": element.first,
                "size": num_blocks,
            }
        )
