import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.functions.markup import SelectorStep, select_values
from tagloom.operators.crawl import PRODUCT_CARD
from tests.pages import IMAGE_WRAPPER_OPEN_TAG, ITEM_OPEN_TAG, card_html, image_html

# All markup here is synthetic, and much of it is deliberately malformed.
CASES = {
    "first image wins": (
        f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG}{image_html('a')}{image_html('b')}",
        ["a"],
    ),
    "no image": (card_html(None) + card_html("b"), [None, "b"]),
    "image outside the frame": (
        f"{ITEM_OPEN_TAG}{image_html('a')}{IMAGE_WRAPPER_OPEN_TAG}<a><b>{image_html('b')}",
        ["b"],
    ),
    "second frame is not tried": (
        f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG}</div>{IMAGE_WRAPPER_OPEN_TAG}{image_html('a')}",
        [None],
    ),
    "second image is not tried": (
        f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG}<img class=thumbnailImage>{image_html('a')}",
        [None],
    ),
    "unclosed card ends at the next": (
        f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG}<p>{card_html('b')}",
        [None, "b"],
    ),
    "unclosed card ends with its list": (
        f"<ul>{ITEM_OPEN_TAG}</ul>{IMAGE_WRAPPER_OPEN_TAG}{image_html('a')}",
        [None],
    ),
    "inner list does not end the card": (
        f"{ITEM_OPEN_TAG}<ul><li>x<li>y</ul>{IMAGE_WRAPPER_OPEN_TAG}{image_html('a')}",
        ["a"],
    ),
    "nested cards": (
        f"{ITEM_OPEN_TAG}<ul>{card_html('a')}</ul>{IMAGE_WRAPPER_OPEN_TAG}{image_html('b')}",
        ["a", "a"],
    ),
    "stray end tags": (
        f"<span>{ITEM_OPEN_TAG}</div></p>{IMAGE_WRAPPER_OPEN_TAG}</span></body>{image_html('a')}",
        ["a"],
    ),
    "slash does not close a div": (
        f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG[:-1]}/>{image_html('a')}",
        ["a"],
    ),
    "table cell ends the card": (
        f"<table><tr><td>{ITEM_OPEN_TAG}<td>{IMAGE_WRAPPER_OPEN_TAG}{image_html('a')}",
        [None],
    ),
    "comments": (
        f"<!-- {card_html('a')} --><!-->{card_html('b')}<!-- {card_html('c')}",
        ["b"],
    ),
    "scripts": (
        f"<SCRIPT a='>'>{card_html('a')}</scripts>{card_html('b')}</Script >{card_html('c')}",
        ["c"],
    ),
    "text areas": (f"<textarea>{card_html('a')}", []),
    "upper case and no quotes": (
        "<LI CLASS=productThumbnailItem><DIV class = 'x\tproductThumbnailImage'>"
        "<IMG title='a > b' data-src=no Class=thumbnailImage\nSRC=/a/ src=b>",
        ["/a/"],
    ),
    "look-alike classes": (
        '<li class="productThumbnailItemAd"><li class="productthumbnailitem">'
        '<li class="x productThumbnailItem"><li title="productThumbnailItem">',
        [],
    ),
    "entities": (
        card_html("a?b=1&amp;c=&#x32;&region=3&copy=4&copy;"),
        ["a?b=1&c=2&region=3&copy=4©"],
    ),
    "cut off inside a tag": (card_html("a") + card_html("b")[:-13], ["a", None]),
    "empty title of a drawing": (
        f"<svg><title/></svg>{card_html('a')}{card_html('b')}",
        ["a", "b"],
    ),
    "empty style of a drawing": (
        f"{card_html('a')}<svg><style/></svg>{card_html('b')}",
        ["a", "b"],
    ),
    "unclosed formula": (
        f"<math><script/><mspace a=b/>{card_html('a')}<style/>{card_html('b')}",
        ["a"],
    ),
    "any heading end tag": (f"{ITEM_OPEN_TAG}<h2>x</h3>{card_html('b')}", [None, "b"]),
    "table cell outside a table": (f"{ITEM_OPEN_TAG}<td>{card_html('b')}", [None, "b"]),
    "templates": (f"<template>{card_html('a')}<td></template>{card_html('b')}", ["b"]),
    "image in a template": (
        f"{ITEM_OPEN_TAG}{IMAGE_WRAPPER_OPEN_TAG}<template>{image_html('a')}</template>{image_html('b')}",
        ["b"],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_product_card_image_urls(case):
    markup, expected = CASES[case]
    assert select_values(markup, PRODUCT_CARD, "src") == expected


def test_supports_custom_selector_steps():
    markup = '<li><a>none</a><a href=x><li><ol><li><a href=" y "></ol><li><a href>'
    assert select_values(markup, [SelectorStep("li"), SelectorStep("a")], "href") == [
        None,
        " y ",
        " y ",
        "",
    ]
    assert select_values(markup, [SelectorStep("a")], "href") == [None, "x", " y ", ""]
    assert select_values(
        "<p id=1><p id=2>", [SelectorStep("p"), SelectorStep("p")], "id"
    ) == [None, None]


@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;#!-", "li", "a", "script", "href", "ul", "9"])
    )
)
def test_parses_arbitrary_markup_without_error(tokens):
    values = select_values(
        "".join(tokens), [SelectorStep("li"), SelectorStep("a")], "href"
    )
    assert len(values) <= tokens.count("li")


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        "<a b='",
        "<script ",
        "<b>",
        "<ul><li>",
        "<li><ul><b></li>",
        "<p><i><td>",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    select_values(piece * 50_000, [SelectorStep("li"), SelectorStep("a")], "href")
    assert time.process_time() - start_time < 5
