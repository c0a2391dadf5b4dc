"""Text blocks of web pages, each with what the page's markup says about it.

A small scanner walks over tags and keeps the open elements, with the end tags that HTML lets
authors leave out.  Scripts, styles, comments and the head never give text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

#: Where a block stands: in an article, nowhere in particular, in a form or an element with a telling name, or in an element for other things.
ARTICLE, OPEN, NAMED, ASIDE = range(4)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>|<[!?/A-Za-z][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_END = {name: re.compile(f"</{name}(?![A-Za-z0-9])[^>]*(?:>|\\Z)", re.I) for name in ("script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "xmp", "noframes", "noembed")}

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr audio b bdi bdo big br button canvas cite code data datalist del dfn em font i img input ins kbd label mark object
optgroup option q s samp select small span strike strong sub sup time tt u var video wbr""".split())
#: Elements that never hold the main text.
OTHER = set("nav footer aside menu dialog select datalist button object canvas audio video".split())
#: Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in the class, id or role of elements that hold something else than the article.
_READERS = "comment|comments|disqus|replies|respond"
_TELLING = f"""{_READERS}|ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|banner|cookie|cookies|consent|gdpr|
notice|notices|popup|modal|newsletter|subscribe|signup|sidebar|complementary|menu|menus|nav|navbar|navigation|breadcrumb|breadcrumbs|
footer|contentinfo|masthead|share|sharing|social|related|search""".replace("\n", "")
_TELLING_NAME = re.compile(rf"(?<![a-z])(?<!no[-_])(?<!has[-_])(?<!with[-_])(?<!without[-_])(?:{_TELLING})(?![a-z])")
_READERS_NAME = re.compile(rf"(?<![a-z])(?<!no[-_])(?<!has[-_])(?<!with[-_])(?<!without[-_])(?:{_READERS})(?![a-z])")


@lru_cache(maxsize=4096)
def _place(tag: str, attributes: str, around: int) -> int:
    """Where the text of an element stands, given where the element itself does."""
    names = ""
    if attributes and tag not in ("html", "body", "main"):
        names = " ".join(m[2].strip("\"'") for m in _NAMES.finditer(attributes))
        names = re.sub("([a-z])([A-Z])", r"\1-\2", names).lower()
    if around == ASIDE or tag in OTHER or (names and _READERS_NAME.search(names)):
        return ASIDE
    if tag == "article" or (names and "article" in names.split()):
        return ARTICLE
    # A headline often stands in the header of its article; elsewhere a header is the site's.
    if tag == "form" or (tag == "header" and around != ARTICLE) or (names and _TELLING_NAME.search(names)):
        return NAMED
    return around


def blocks(html: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page in order, as (place, text).

    Character references are decoded, white space becomes one space, and blocks without text are
    left out.  What stands inline but elsewhere, such as an advert within a sentence, leaves its
    block.  Broken markup never fails: an element that does not close lasts as long as the one
    around it, and a tag cut off at the end of the page is passed over.
    """
    html = html or ""
    found: list[tuple[int, str]] = []
    open_elements: list[tuple[str, int]] = []
    pieces: list[str] = []
    place = block_place = OPEN

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((block_place, text))
        pieces.clear()

    at = 0
    while True:
        tag = _TAG.search(html, at)
        if place == block_place:
            pieces.append(html[at : tag.start() if tag else None])
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in _END:
            end = None if tag[1] else _END[name].search(html, at)
            at = end.end() if end else at if tag[1] else len(html)
            continue
        inline = name in INLINE
        if name == "br":
            pieces.append(" ")
        elif not inline:
            flush()
        if tag[1]:
            _close(open_elements, name, inline)
        elif name not in VOID:
            if not inline:
                _close_implied(open_elements, name)
            around = open_elements[-1][1] if open_elements else OPEN
            open_elements.append((name, _place(name, tag[3] if _NAMES.search(tag[3]) else "", around)))
        place = open_elements[-1][1] if open_elements else OPEN
        block_place = block_place if inline else place
    flush()
    return found


def _close(open_elements: list[tuple[str, int]], name: str, inline: bool) -> None:
    """End the innermost element of that name with all inside it; an inline one only within its block."""
    for depth in range(len(open_elements) - 1, -1, -1):
        if open_elements[depth][0] == name:
            del open_elements[depth:]
            return
        if inline and open_elements[depth][0] not in INLINE:
            return


def _close_implied(open_elements: list[tuple[str, int]], name: str) -> None:
    """End the paragraph, list item or cell that a new block ends by itself."""
    ends = SIBLINGS.get(name, set()) | {"p"}
    for depth in range(len(open_elements) - 1, -1, -1):
        other = open_elements[depth][0]
        if other in ends:
            del open_elements[depth:]
        elif other not in INLINE:
            break
