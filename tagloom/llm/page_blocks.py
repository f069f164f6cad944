"""Split an HTML page into text blocks and classify each block by its markup."""

import functools
import html
import re
from enum import IntEnum
from typing import NamedTuple

from tagloom.functions import markup


class Zone(IntEnum):
    """The page region of a block: boilerplate, unmarked body, or marked main or article content."""

    ASIDE = 0
    BODY = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    zone: Zone
    tags_before: str
    text: str


_BLOCK_BOUNDARY_TAGS = markup.BLOCK_TAGS - {
    "applet",
    "button",
    "object",
    "select",
    "template",
}
_BLOCK_BOUNDARY_TAGS |= {"body", "br", "hr", "html", "legend"}
_BLOCK_BOUNDARY_TAGS |= {f"/{tag}" for tag in _BLOCK_BOUNDARY_TAGS}
# Tags, ARIA roles and class name keywords that mark an element as boilerplate or as content.
_ASIDE_TAGS = set(
    "aside audio button canvas dialog footer menu nav noscript object select svg video".split()
)
_ASIDE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ASIDE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_COMMENT_WORDS = {"comment", "comments", "replies", "reply"}
# Words that only describe position or shape. Combining one with a keyword above does not change
# that keyword's meaning.
_LAYOUT_WORDS = set(
    """area articles bar block body bottom box btn button buttons container content form icons
    inline inner item left link links list main outer panel post posts right section site slot
    stories top unit wrap wrapper""".split()
)
_CONTENT_NAME = re.compile(
    r"(?<!\S)(?:article|content|entry|main|post|story)(?:[-_]*(?:body|content|text))?(?!\S)",
    re.IGNORECASE,
)
# Class names like "has-sidebar" describe the page rather than identify a region of it.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:\w+-)?(?:category|has|is|no|tag|with)[-_]\S*"
)
# Heading ids are derived from the heading text, so they are not used as cues.
_HEADING = re.compile("h[1-6]")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")


class _ElementContext(NamedTuple):
    """Parser state inside an open element.

    ``is_doubted`` is set when a class name or id is the only evidence that it is boilerplate.
    """

    zone: Zone = Zone.BODY
    in_form: bool = False
    in_link: bool = False
    in_title: bool = False
    is_doubted: bool = False
    in_named_span: bool = False


def _extract_cue_words(names: str) -> set[str]:
    """Return the cue words of unambiguous names, such as "share-buttons" but not "share-price"."""
    word_sets = (
        {word.lower() for word in _WORD.findall(name)} - _LAYOUT_WORDS
        for name in names.split()
    )
    return set().union(*(words for words in word_sets if words <= _ASIDE_WORDS))


@functools.lru_cache(maxsize=4_096)
def _enter_element(
    outer: _ElementContext, tag: str, attributes: str, has_article: bool
) -> tuple[_ElementContext, str]:
    """Return the context inside a start tag, and a token made of the tag's name and classes.

    Class names and ids are weak cues. They never remove a page's first article or words in the
    middle of a block. Inside an article, only an unambiguous name removes an element.
    """

    def get_attr(name: str) -> str | None:
        return (
            markup.get_attribute(attributes, name)
            if name in attributes.lower()
            else None
        )

    classes = get_attr("class") or ""
    role = get_attr("role")
    element_id = "" if _HEADING.fullmatch(tag) else get_attr("id") or ""
    names = _DESCRIPTIVE_NAME.sub("", f"{classes} {element_id}")
    words = {word.lower() for word in _WORD.findall(names)}
    is_hidden = get_attr("hidden") is not None or _HIDDEN_STYLE.search(
        get_attr("style") or ""
    )
    is_page_header = (tag == "header" or "header" in words) and outer.zone < Zone.MAIN
    is_article = "article" in (tag, role)
    is_block = tag in _BLOCK_BOUNDARY_TAGS
    has_cue = bool(words & _ASIDE_WORDS) and tag not in ("body", "html")
    unambiguous_cues = _extract_cue_words(names) if has_cue else set()
    if is_hidden or is_page_header or tag in _ASIDE_TAGS or role in _ASIDE_ROLES:
        context = outer._replace(zone=Zone.ASIDE, is_doubted=False)
    elif "main" in (tag, role):
        context = _ElementContext(max(outer.zone, Zone.MAIN))
    elif outer.zone == Zone.ASIDE and not outer.is_doubted:
        context = outer
    elif is_block and unambiguous_cues & _COMMENT_WORDS:
        context = outer._replace(zone=Zone.ASIDE, is_doubted=False)
    elif is_article and not (
        has_article and (unambiguous_cues or outer.zone == Zone.ASIDE)
    ):
        context = _ElementContext(Zone.ARTICLE)
    elif outer.zone == Zone.ASIDE:
        context = outer
    elif has_cue and is_block:
        keep_zone = outer.zone == Zone.ARTICLE and not unambiguous_cues
        context = outer._replace(
            zone=outer.zone if keep_zone else Zone.ASIDE, is_doubted=True
        )
    elif _CONTENT_NAME.search(names) and tag in ("div", "section", "td"):
        context = _ElementContext(max(outer.zone, Zone.MAIN))
    else:
        context = outer._replace(
            in_form=outer.in_form or tag == "form",
            in_link=outer.in_link or tag == "a" and "href" in attributes.lower(),
            in_title=outer.in_title or tag == "h1",
            in_named_span=outer.in_named_span or bool(unambiguous_cues),
        )
    return context, f"<{'.'.join([tag, *classes.split()])}>"


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and Python
    # refuses to parse integers with thousands of digits.
    return html.unescape(_LONG_NUMBER.sub(r"\1", text) if "&#" in text else text)


def _classify_zone(contexts: list[_ElementContext]) -> Zone:
    """Derive a block's zone from its text contexts. Link-only blocks count as menu entries."""
    first = contexts[0]
    is_menu = first.zone < Zone.ARTICLE and all(
        ctx.in_link and not ctx.in_title for ctx in contexts
    )
    is_aside = first.in_form or is_menu or all(ctx.in_named_span for ctx in contexts)
    return Zone.ASIDE if is_aside else first.zone


def _parse_blocks(
    page: str, has_article: bool
) -> tuple[list[Block], set[int], set[int]]:
    """Return a page's blocks, the indices of titles, and the indices of suspected boilerplate."""
    blocks = []
    title_indices = set()
    suspect_indices = set()
    context_stack = [_ElementContext()]
    tags, parts, contexts = [], [], []
    for text, tag, attributes, depth, depth_after in markup.iter_tags(page):
        if text:
            context = context_stack[-1]
            # Drop inline boilerplate, such as a button, without splitting the surrounding text.
            if (
                contexts
                and contexts[0].zone == Zone.ASIDE
                and context.zone > Zone.ASIDE
            ):
                parts, contexts = [], []
            if (
                not contexts
                or context.zone > Zone.ASIDE
                or contexts[0].zone == Zone.ASIDE
            ):
                parts.append(text := _decode_entities(text))
                if text and not text.isspace():
                    contexts.append(context)
        if parts and tag in _BLOCK_BOUNDARY_TAGS:
            if contexts:
                if contexts[0].in_title:
                    title_indices.add(len(blocks))
                if contexts[0].is_doubted:
                    suspect_indices.add(len(blocks))
                text = " ".join("".join(parts).split())
                blocks.append(Block(_classify_zone(contexts), " ".join(tags), text))
                tags = []
            parts, contexts = [], []
        del context_stack[depth + 1 :]
        if depth_after > depth:
            context, token = _enter_element(
                context_stack[-1], tag, attributes, has_article
            )
            has_article |= context.zone == Zone.ARTICLE
            context_stack.append(context)
            tags.append(token)
        else:
            tags.append(f"<{tag}>")
    return blocks, title_indices, suspect_indices


def split_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    If the page marks its content, everything else except the title becomes `Zone.ASIDE`. Articles
    with less text than the rest of the page may be teasers, so they do not override the marked main
    region. Elements in an article with an ambiguous class name or id are treated as unmarked, so a
    lower repetition threshold removes them.
    """

    def count_chars(zone: Zone) -> int:
        non_title_blocks = (
            block for i, block in enumerate(blocks) if i not in title_indices
        )
        return sum(len(block.text) for block in non_title_blocks if block.zone == zone)

    blocks, title_indices, suspect_indices = _parse_blocks(page, has_article=False)
    if 0 < count_chars(Zone.ARTICLE) < count_chars(Zone.BODY) + count_chars(Zone.MAIN):
        blocks, title_indices, suspect_indices = _parse_blocks(page, has_article=True)
    content_zone = max((block.zone for block in blocks), default=Zone.BODY)
    if count_chars(Zone.MAIN) > count_chars(Zone.ARTICLE):
        content_zone = Zone.MAIN
    for i, block in enumerate(blocks):
        if Zone.ASIDE < block.zone < content_zone and i not in title_indices:
            blocks[i] = block._replace(zone=Zone.ASIDE)
        elif i in suspect_indices:
            blocks[i] = block._replace(zone=min(block.zone, Zone.BODY))
    return blocks
