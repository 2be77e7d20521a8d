"""Strip the markup from an HTML page, producing one line per block of text.

Minified pages have no line breaks, so lines are split on block-level tags. Elements explicitly marked as non-content
are stripped together with their text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by parsing and layout behaviour.
RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend
    li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CODE_TAGS = frozenset("code kbd pre samp".split())
SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Elements, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo sidebar signup sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words about as likely to indicate boilerplate as to name the topic of an article section.
AMBIGUOUS_WORDS = frozenset(
    "discussion foot recommended related replies reply respond share sharing social".split()
)
# Words that only describe an element's position or container, as in "left-sidebar".
LAYOUT_WORDS = frozenset(
    "area bar block bottom box container left list main right section site top wrapper".split()
)
# A header inside such an element, or named like one, is treated as content.
CONTENT_WORDS = frozenset("article content entry main post section story".split())
# A class name with one of these describes the element's state or topic, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
          | [!?/][^>]*+>?
          | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SENTENCE_ENDS = frozenset(".!?。")
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Box:
    """A container element and the range of lines inside it."""

    parent: "Box | None"
    tag: str
    classes: str
    first: int
    end: int = 0


@dataclass(slots=True, eq=False)
class Doubt:
    """A boilerplate candidate: a form, a reply, or an element whose class or id suggests boilerplate.

    If it contains an article, it may be the page wrapper. Unless it is ``firm``, the ``prose`` lines directly inside it
    may reclassify it as content, in which case the enclosing candidate, ``outer``, applies.
    """

    tag: str
    firm: bool
    outer: "Doubt | None"
    holds_article: bool = False
    prose: "list[Line]" = field(default_factory=list)


class Line(NamedTuple):
    """A block of text with its ``linked`` character count and its innermost container and boilerplate candidate.

    Links that are part of a sentence do not count as linked.
    """

    text: str
    linked: int
    box: Box
    headline: bool
    doubt: Doubt | None


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    stripped: bool = False
    link: bool = False
    headline: bool = False
    doubt: Doubt | None = None
    direct: bool = False
    code: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, unescaped and with whitespace collapsed. Tolerates unbalanced tags."""
    lines: list[Line] = []
    stack = [_OpenElement("", Box(None, "", "", 0))]
    open_tags: Counter[str] = Counter()
    text_nodes: list[tuple[str, _OpenElement]] = []

    def flush_line() -> None:
        if text_nodes:
            lines.extend(_build_line(text_nodes))
            text_nodes.clear()

    def close_element(tag: str) -> None:
        while True:
            element = stack.pop()
            open_tags[element.tag] -= 1
            element.box.end = len(lines)
            if element.tag == tag:
                return

    for text, closing, tag, attributes in _tokenize(html):
        if text and not stack[-1].stripped:
            text_nodes.append((text, stack[-1]))
        if tag in BLOCK_TAGS:
            flush_line()
        if closing:
            if open_tags[tag]:
                close_element(tag)
        elif tag and tag not in VOID_TAGS and not _is_self_closing(tag, attributes):
            if (stack[-1].tag == "p" and tag in BLOCK_TAGS) or (
                stack[-1].tag == tag and tag in SIBLING_CLOSED_TAGS
            ):
                close_element(stack[-1].tag)
            stack.append(_open_element(stack[-1], tag, attributes, len(lines)))
            open_tags[tag] += 1
    flush_line()
    close_element("")
    return lines


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, declarations and raw text elements have an empty tag name."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
        yield text, bool(closing), "" if tag in RAW_TEXT_TAGS else tag, attributes
    yield html[position:], False, "", ""


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Check for a self-closing tag such as ``<svg/>``. A slash that ends an unquoted value is part of that value."""
    return tag not in BLOCK_TAGS and f" {attributes}".endswith(('"/', "'/", " /"))


def _open_element(
    parent: _OpenElement, tag: str, attribute_text: str, line_no: int
) -> _OpenElement:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    box = parent.box
    role = attributes.get("role")
    in_code = parent.code or tag in CODE_TAGS
    stripped = (
        parent.stripped
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or _is_hidden(attributes)
    )
    candidate = (
        None if in_code else _detect_boilerplate(parent, tag, attributes, line_no)
    )
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    if parent.doubt and (is_article or tag in ("main", "h1")):
        parent.doubt.holds_article = True
    # Treat an article as one container regardless of nesting, and keep a content header in its parent's container.
    if (
        (is_article or tag in CONTAINER_TAGS)
        and box.tag != "article"
        and (tag != "header" or candidate)
    ):
        box = Box(
            box, "article" if is_article else tag, attributes.get("class", ""), line_no
        )
    in_link = (tag == "a" and "href" in attributes) or (parent.link and tag != "p")
    in_headline = tag == "h1" or (parent.headline and tag not in BLOCK_TAGS)
    direct = bool(candidate) or (
        parent.direct
        and tag not in CONTAINER_TAGS
        and tag not in HEADING_TAGS
        and tag != "li"
    )
    return _OpenElement(
        tag,
        box,
        stripped,
        in_link,
        in_headline,
        candidate or parent.doubt,
        direct,
        in_code,
    )


def _detect_boilerplate(
    parent: _OpenElement, tag: str, attributes: dict[str, str], line_no: int
) -> Doubt | None:
    """Return a boilerplate candidate for the element, or None if it looks like content.

    Classes are a stronger signal than ids: a class describes an element's purpose, while an id often repeats a heading.
    """
    classes = _name_words(attributes.get("class", ""))
    ids = _name_words(
        ""
        if tag in HEADING_TAGS or parent.tag in HEADING_TAGS
        else attributes.get("id", "")
    )
    names, box = classes | ids, parent.box
    is_page_header = "header" in (tag, *names) and CONTENT_WORDS.isdisjoint(
        [box.tag, *names - {"main"}]
    )
    is_reply = tag == box.tag == "article" and line_no - box.first > 1
    keyword_match = classes & BOILERPLATE_WORDS or (
        ids & BOILERPLATE_WORDS and ids <= BOILERPLATE_WORDS | LAYOUT_WORDS
    )
    high_confidence = tag == "form" or is_page_header or is_reply or keyword_match
    if high_confidence or ids & BOILERPLATE_WORDS or names & AMBIGUOUS_WORDS:
        return Doubt(tag, bool(high_confidence), parent.doubt)
    return None


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _INVISIBLE.search(attributes.get("style", "")) is not None
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _name_words(names: str) -> set[str]:
    split_names = (
        [part.lower() for part in _NAME_PART.findall(name)] for name in names.split()
    )
    return {
        part for parts in split_names if QUALIFIERS.isdisjoint(parts) for part in parts
    }


def _build_line(text_nodes: list[tuple[str, _OpenElement]]) -> list[Line]:
    """Join text nodes into at most one line, dropping suspected boilerplate spans inside ordinary text."""
    nonblank_elements = [element for text, element in text_nodes if not text.isspace()]
    if not nonblank_elements:
        return []
    first = next(
        (element for element in nonblank_elements if not element.doubt),
        nonblank_elements[0],
    )
    spans = [
        (_decode(text), element.link)
        for text, element in text_nodes
        if element.doubt is first.doubt
    ]
    text = " ".join("".join(span for span, _ in spans).split())
    link_chars = sum(len(" ".join(span.split())) for span, in_link in spans if in_link)
    unlinked_text = (
        "".join(span for span, in_link in spans if not in_link).rstrip()
        if link_chars
        else ""
    )
    in_sentence = (
        any(map(str.isalpha, unlinked_text))
        and {unlinked_text[-1], text[-1]} <= _SENTENCE_ENDS
    )
    lines = (
        [
            Line(
                text,
                0 if in_sentence else link_chars,
                first.box,
                first.headline,
                first.doubt,
            )
        ]
        if text
        else []
    )
    if first.direct:
        first.doubt.prose += lines
    return lines


def _decode(text: str) -> str:
    """Unescape HTML entities, first shortening overlong numeric references to avoid Python's int conversion limit."""
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
