"""A lenient, single-pass HTML tokenizer that emits tag and text tokens."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Token kinds other than tag names.
WORDS = "#words"
LINK_WORDS = "#link"
BOILERPLATE = "#furniture"
MENU_ITEM = "#menu-item"
OTHER_TAG = "#tag"

# HTML elements, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi big cite code del dfn em font i img ins kbd mark q s samp small span strong sub "
    "sup time tt u var wbr".split()
)
ITEM_TAGS = frozenset("caption dd dt figcaption li tbody td tfoot th thead tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"

# Keywords in a class, id or role that identify page sections. Side content may contain its own
# article elements, which are not part of the main content.
_SIDE_CONTENT_NAMES = frozenset(
    "comment comments complementary disqus related replies reply teaser widget".split()
)
_BOILERPLATE_NAMES = _SIDE_CONTENT_NAMES | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent contentinfo "
    "cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo share sidebar social sponsor sponsored subscribe toolbar".split()
)

# Labels that describe an element's contents or layout rather than its purpose.
_DESCRIPTIVE_LABEL = re.compile(
    "^(has|no|with|tag|category|layout)[-_]|[-_](enabled|open|closed)$|(content|main).*sidebar"
)

# Every alternative can also terminate at end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    rf"""<(?:
        ({_RAW_TEXT_TAGS})(?=[\s/>]) .*? (?: </\1\s*> | \Z )
      | (/?) ([a-z][^\s/>]*) ( (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* ) (?: > | \Z )
      | !-- .*? (?: --> | \Z )
      | [!?] [^>]* (?: > | \Z )
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Token(NamedTuple):
    """A tag, a sequence of ``count`` words, or an entire boilerplate element.

    ``marked`` indicates whether the token is inside an ``article`` or ``main`` element.
    """

    kind: str
    count: int
    marked: bool
    ends_block: bool = False
    text: str = ""


class _Scope(NamedTuple):
    """Parser state within an open element."""

    tag: str = ""
    marked: bool = False
    linked: bool = False
    furniture: bool = False
    sidelined: bool = False


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and HTML comments.

    Elements marked up as boilerplate (menus, ads, user comments, etc.) collapse to one token with
    no text. Unmatched end tags are ignored, and an end tag also closes any open descendants.
    """
    tokens: list[Token] = []
    scopes = [_Scope()]
    open_tags = Counter()
    position = 0

    def add_words(raw_text: str) -> None:
        scope = scopes[-1]
        if raw_text and not scope.furniture:
            text = _unescape(raw_text)
            kind = LINK_WORDS if scope.linked else WORDS
            tokens.append(Token(kind, len(text.split()), scope.marked, False, text))

    def add_tag(tag: str, scope: _Scope) -> None:
        if not scope.furniture:
            kind = tag if tag in BLOCK_TAGS or tag in INLINE_TAGS else OTHER_TAG
            tokens.append(Token(kind, 1, scope.marked, tag in BLOCK_TAGS))

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            scope = scopes.pop()
            open_tags[scope.tag] -= 1
            if scope.tag == tag:
                return add_tag(tag, scope)

    for match in _MARKUP.finditer(page):
        add_words(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag or (tag == scopes[-1].tag and tag in _IMPLICITLY_CLOSED_TAGS):
            close_tag(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and "=" not in attributes):
            add_tag(tag, scopes[-1])
        elif not is_end_tag:
            parent, scope = scopes[-1], _enter_scope(scopes[-1], tag, attributes)
            if scope.furniture and not parent.furniture:
                tokens.append(Token(BOILERPLATE, 1, parent.marked, tag in BLOCK_TAGS))
            add_tag(tag, scope)
            scopes.append(scope)
            open_tags[tag] += 1
    add_words(page[position:])
    _mark_menu_items(tokens)
    return tokens


def _mark_menu_items(tokens: list[Token]) -> None:
    """Reclassify tags of link-heavy list items and table cells as ``MENU_ITEM``, in place."""
    start, n_plain_words, n_link_words = 0, 0, 0
    for end, token in enumerate(tokens):
        if token.kind == WORDS:
            n_plain_words += token.count
        elif token.kind == LINK_WORDS:
            n_link_words += token.count
        elif token.ends_block:
            for boundary in (
                (start, end) if n_link_words >= max(n_plain_words, 1) else ()
            ):
                if tokens[boundary].kind in ITEM_TAGS:
                    tokens[boundary] = tokens[boundary]._replace(kind=MENU_ITEM)
            start, n_plain_words, n_link_words = end, 0, 0


def _enter_scope(parent: _Scope, tag: str, attributes: str) -> _Scope:
    names, is_hidden = (
        _parse_attributes(attributes)
        if attributes and tag != "body"
        else (frozenset(), False)
    )
    in_link = parent.linked or tag == "a"
    if (
        tag == "main"
        or "main" in names
        and not names & _BOILERPLATE_NAMES
        and not parent.sidelined
    ):
        return _Scope(tag, parent.marked or tag == "main", in_link)
    is_side_content = (
        parent.sidelined
        or is_hidden
        or tag in ("aside", "footer")
        or bool(names & _SIDE_CONTENT_NAMES)
    )
    if tag == "article":
        # Don't inherit the boilerplate flag: an unclosed menu or page-wide form may wrap the article.
        return _Scope(
            tag,
            parent.marked or not is_side_content,
            in_link,
            is_side_content,
            is_side_content,
        )
    is_article_header = parent.marked and (
        tag == "header" or names & _BOILERPLATE_NAMES == {"header"}
    )
    is_boilerplate = not is_article_header and (
        tag in _BOILERPLATE_TAGS or bool(names & _BOILERPLATE_NAMES)
    )
    return _Scope(
        tag,
        parent.marked,
        in_link,
        parent.furniture or is_side_content or is_boilerplate,
        is_side_content,
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    semantic_labels = (
        label for label in labels if not _DESCRIPTIVE_LABEL.search(label)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return frozenset(re.findall("[a-z]+", " ".join(semantic_labels))), is_hidden


def _unescape(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits. Such values are not valid code points.
        return html.unescape(re.sub("&#[0-9]{100,};?", "�", raw_text))
