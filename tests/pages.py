"""Synthetic listing pages and a reference extractor that builds the full element tree."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

ITEM_OPEN_TAG = '<li class="productThumbnailItem">'
IMAGE_WRAPPER_OPEN_TAG = '<div class="productThumbnailImage">'


def image_html(src: str) -> str:
    return f'<img class="thumbnailImage" src="{src}">'


def card_html(src: str | None) -> str:
    return f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG}{'' if src is None else image_html(src)}</div></li>"


def page_html(*cards: str) -> bytes:
    return f"<html><body><ul>{''.join(cards)}</ul></body></html>".encode()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        open_list_tags = [
            element.tag for element in self.path if element.tag in ("li", "ol", "ul")
        ]
        if tag == "li" and open_list_tags[-1:] == ["li"]:
            self.handle_endtag("li")
        element = SubElement(
            self.path[-1], tag, {k: v or "" for k, v in reversed(attrs)}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]


def reference_attribute_values(
    html: str, selectors, attribute: str
) -> list[str | None]:
    def find_matches(parent: Element, tag: str, css_class: str | None) -> list[Element]:
        descendants = parent.findall(f".//{tag}")
        return [
            e
            for e in descendants
            if css_class is None or css_class in e.get("class", "").split()
        ]

    def extract_value(element: Element, remaining_selectors) -> str | None:
        if not remaining_selectors:
            return element.get(attribute)
        matches = find_matches(element, *remaining_selectors[0])
        return extract_value(matches[0], remaining_selectors[1:]) if matches else None

    builder = _TreeBuilder()
    builder.feed(html)
    return [
        extract_value(item, selectors[1:])
        for item in find_matches(builder.path[0], *selectors[0])
    ]
