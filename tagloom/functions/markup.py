"""Tokenize an HTML page and extract attribute values, following browser parsing rules.

No DOM tree is built: tags are scanned in order while a stack tracks the open elements.
"""

import html
import html.entities
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple


class SelectorStep(NamedTuple):
    """One step of a selector: a lower-case tag name and an optional CSS class."""

    tag: str
    css_class: str | None = None


# Element categories from the HTML standard's parsing rules.
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title xmp".split()
_HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
_FOREIGN_ROOTS = {"math", "svg"}
_HTML_INTEGRATION_POINTS = set("desc foreignobject mi mn mo ms mtext title".split())
_FOREIGN_BREAKOUT_TAGS = set(
    """b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img
    li listing menu meta nobr ol p pre ruby s small span strike strong sub sup table tt u ul
    var""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = set("body head html".split())
_TABLE_TAGS = set("caption colgroup table tbody td tfoot th thead tr".split())
_SCOPE_TAGS = set("applet caption marquee object table td template th".split())
BLOCK_TAGS = _SCOPE_TAGS | _TABLE_TAGS
BLOCK_TAGS |= set(
    """address article aside blockquote button center dd details dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section select
    summary ul""".split()
)
_LIST_SCOPE_TAGS = _SCOPE_TAGS | {"ol", "ul"}
_ITEM_SCOPE_TAGS = BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to the elements it implicitly closes and the scope boundaries that stop it.
_IMPLIED_END_TAGS = {
    "a": (["a"], BLOCK_TAGS),
    "li": (["li"], _ITEM_SCOPE_TAGS),
    "dd": (["dd", "dt"], _ITEM_SCOPE_TAGS),
    "dt": (["dd", "dt"], _ITEM_SCOPE_TAGS),
    "td": (["td", "th"], {"table", "template"}),
    "th": (["td", "th"], {"table", "template"}),
    "tr": (["tr"], {"table", "template"}),
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<complete>>?)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_ENTITY = re.compile(r"&(?:#\w+;?|([A-Za-z0-9]+[;=]?))")


def _decode_entity(found: re.Match) -> str:
    # In attributes, only full entity names are decoded, so "&reg" in "?a=1&region=2" is left as is.
    is_entity = found[1] is None or found[1] in html.entities.html5
    try:
        return html.unescape(found[0]) if is_entity else found[0]
    except ValueError:
        return "\N{REPLACEMENT CHARACTER}"


def get_attribute(attributes: str, attribute_name: str) -> str | None:
    """Return the decoded value of the first attribute with the given lower-case name, or None."""
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            value = "".join(value_groups)
            return _ENTITY.sub(_decode_entity, value) if "&" in value else value
    return None


def _is_self_closing(attributes: str) -> bool:
    """Check whether a tag ends in a slash that is not part of an unquoted attribute value."""
    if not attributes.endswith("/"):
        return False
    return all(
        match.end() < len(attributes) for match in _ATTRIBUTE.finditer(attributes)
    )


def _has_class(attributes: str, css_class: str | None) -> bool:
    if css_class is None:
        return True
    return css_class in _CLASS_NAME.findall(get_attribute(attributes, "class") or "")


class _OpenElementStack:
    """The stack of open elements, indexed by tag so that no operation has to scan it."""

    def __init__(self):
        self._tags: list[str] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self.templates = self._depths["template"]
        # For the document root and each open element, whether its content is SVG or MathML.
        self.holds_foreign = [False]

    def _pop(self) -> None:
        self._depths[self._tags.pop()].pop()
        self.holds_foreign.pop()

    def _close(self, tag: str, scope_tags: Collection[str]) -> None:
        """Close the innermost ``tag`` and its open descendants, unless one is in ``scope_tags``."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if depth + 1 < len(self._tags):
            if any(
                depths and depths[-1] > depth
                for depths in map(self._depths.get, scope_tags)
            ):
                return
        while len(self._tags) > depth:
            self._pop()

    def _make_way(self, tag: str) -> bool:
        """Apply the end tags implied by an HTML start tag; return whether it opens an element."""
        if tag in _TABLE_TAGS and tag != "table" and not self._depths["table"]:
            return False
        if tag in _IMPLIED_END_TAGS:
            end_tags, scope_tags = _IMPLIED_END_TAGS[tag]
            for end_tag in end_tags:
                self._close(end_tag, scope_tags)
        if tag in BLOCK_TAGS:
            self._close("p", _SCOPE_TAGS)
            if tag in _HEADING_TAGS and self._tags and self._tags[-1] in _HEADING_TAGS:
                self._pop()
        return (
            tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and tag not in _RAW_TEXT_ENDS
        )

    def start(self, tag: str, attributes: str) -> int:
        """Handle a start tag and return the element's depth."""
        while self.holds_foreign[-1] and tag in _FOREIGN_BREAKOUT_TAGS:
            self._pop()
        is_foreign = self.holds_foreign[-1] or tag in _FOREIGN_ROOTS
        opens_element = (
            not _is_self_closing(attributes) if is_foreign else self._make_way(tag)
        )
        depth = len(self._tags)
        if opens_element:
            self._tags.append(tag)
            self._depths[tag].append(depth)
            self.holds_foreign.append(
                is_foreign and tag not in _HTML_INTEGRATION_POINTS
            )
        return depth

    def end(self, tag: str) -> int:
        """Handle an end tag, ignoring it if unmatched, and return the new depth."""
        if self._tags and self._tags[-1] == tag:
            self._pop()
        elif tag == "template":
            self._close(tag, ())
        elif tag in _HEADING_TAGS:
            self._close(
                max(_HEADING_TAGS, key=lambda heading: self._depths[heading][-1:]),
                _SCOPE_TAGS,
            )
        elif tag in _TABLE_TAGS:
            self._close(tag, ("table", "template"))
        elif tag in BLOCK_TAGS:
            self._close(tag, _LIST_SCOPE_TAGS if tag == "li" else _SCOPE_TAGS)
        else:
            self._close(tag, BLOCK_TAGS)
        return len(self._tags)


def iter_tags(page: str) -> Iterator[tuple[str, str, str, int, int]]:
    """Yield (preceding text, name, attributes, depth, depth after the tag) for each tag.

    End tag names start with a slash, and the last item is always ``/html`` at depth 0. Comments
    and the content of templates and raw text elements, such as scripts and styles, are skipped.
    """
    stack = _OpenElementStack()
    holds_foreign = stack.holds_foreign
    templates = stack.templates
    position, text = 0, ""
    while match := _MARKUP.search(page, position):
        in_template = bool(templates)
        if not in_template:
            text += page[position : match.start()]
        position = match.end()
        slash, tag, attributes, complete = match.groups()
        if not complete:
            continue
        tag = tag.lower()
        if tag in _RAW_TEXT_ENDS and not slash and not holds_foreign[-1]:
            position = _RAW_TEXT_ENDS[tag].search(page, position).end()
        depth = stack.end(tag) if slash else stack.start(tag, attributes)
        if not in_template:
            yield text, slash + tag, attributes, depth, len(holds_foreign) - 1 - len(
                templates
            )
            text = ""
    yield text if templates else text + page[position:], "/html", "", 0, 0


def _iter_start_tags(
    page: str, tag_names: Collection[str]
) -> Iterator[tuple[str, str, int, int]]:
    """Yield (name, attributes, depth, minimum depth since the last match) per matching tag."""
    min_depth = 0
    for _, tag, attributes, depth, _ in iter_tags(page):
        if depth < min_depth:
            min_depth = depth
        if tag in tag_names:
            yield tag, attributes, depth, min_depth
            min_depth = depth + 1


def select_values(
    page: str, steps: Sequence[SelectorStep], attribute: str
) -> list[str | None]:
    """Return one value for each element that matches the first step, in document order.

    Each subsequent step selects the first matching descendant of the previous element. The value
    is the last element's attribute, or None if an element or the attribute is missing.
    """
    values: list[str | None] = []
    # For each step, the pending matches as (index into values, depth of the element searched).
    pending_by_step: list[list[tuple[int, int]]] = [[] for _ in steps]
    reversed_steps = list(enumerate(steps))[::-1]
    for tag, attributes, depth, min_depth in _iter_start_tags(
        page, {step.tag for step in steps}
    ):
        for step_index, step in reversed_steps:
            pending = pending_by_step[step_index]
            while pending and pending[-1][1] >= min_depth:
                pending.pop()
            if tag != step.tag or not _has_class(attributes, step.css_class):
                continue
            if step_index == 0:
                pending.append((len(values), depth))
                values.append(None)
            for value_index, _ in pending:
                if step_index + 1 < len(steps):
                    pending_by_step[step_index + 1].append((value_index, depth))
                else:
                    values[value_index] = get_attribute(attributes, attribute)
            pending.clear()
    return values
