"""Stack-based fallback HTML parser for pages with nested or unclosed elements."""

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape

# CSS classes that identify the description and fields on a listing page.
DESCRIPTION_CLASSES = ["row-fluid", "printsmall"]
FIELD_CLASS = "row"

# HTML elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Quantifiers are possessive and every branch can stop at end of input, so matching takes linear time.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>script|style)(?=[\s>]){ATTRIBUTES}(?:>|\Z)(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Numeric character references this long are not valid code points, and Python can refuse to parse them.
OVERLONG_ENTITY = re.compile(r"&#[0-9]{600,};?")


def parse_page_parts(
    page: str, is_target: Callable[[str, str], bool], stop_after: str | None = None
) -> dict:
    """Extract the title, description and fields in one pass, up to the end of the first ``stop_after`` element.

    Unclosed elements end with their parent. ``text_nodes`` collects the text between tags, and each element is
    tracked as an index range into that list.
    """
    page = OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", page)
    text_nodes: list[str] = []
    spans: dict[str, list[list]] = {"title": [], "div": [], "li": []}
    open_elements: list[tuple[str, list]] = []
    depth: dict[str, int] = defaultdict(int)
    position = 0
    for tag in MARKUP.finditer(page):
        start, end = tag.span()
        if start > position:
            text_nodes.append(unescape(page[position:start]))
        position = end
        _, content, closing_slash, name, attributes = tag.groups()
        if name is None:
            text_nodes.append(content or "")
            continue
        name = name.lower()
        if closing_slash:
            closed_tag = None
            while closed_tag != name and depth[name]:
                closed_tag, span = open_elements.pop()
                depth[closed_tag] -= 1
                span[1] = len(text_nodes)
            if closed_tag and closed_tag == stop_after and not depth[closed_tag]:
                break
        elif name not in VOID_ELEMENTS:
            span = [len(text_nodes), None]
            if name in spans and is_target(name, attributes):
                spans[name].append(span)
            if attributes.endswith("/"):
                span[1] = len(text_nodes)
            else:
                open_elements.append((name, span))
                depth[name] += 1
    else:
        text_nodes.append(unescape(page[position:]))
    titles, descriptions, fields = (
        ["".join(text_nodes[start:end]) for start, end in tag_spans]
        for tag_spans in spans.values()
    )
    return {
        "title": next(iter(titles), None),
        "description": next(iter(descriptions), None),
        "fields": fields,
    }


def is_wanted(name: str, attributes: str) -> bool:
    """Return whether a title, div or li element with these attributes should be extracted."""
    if name == "title":
        return True
    class_values = (
        "".join(value)
        for key, *value in ATTRIBUTE.findall(attributes)
        if key.lower() == "class"
    )
    classes = unescape(next(class_values, "")).split()
    return FIELD_CLASS in classes if name == "li" else classes == DESCRIPTION_CLASSES
