"""Parsing a long batch of pages takes no more memory than a short one."""

import tracemalloc

import pyarrow as pa

from hammerline.functions import html_page

# A made-up page with much text in few elements.
PAGE = "<html><strong class='group-title-label'>Make</strong><p>{}" + "lorem ipsum " * 2000 + "</p></html>"


def most_held(pages):
    html = pa.array([PAGE.format(i) for i in range(pages)])
    tracemalloc.start()
    parsed = html_page._page_fields_arrow.func(html)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(parsed) == pages and parsed[pages - 1].as_py() == html_page.parse_page(html[pages - 1].as_py())
    return most


def test_memory_does_not_grow_with_the_batch():
    most_held(10)
    assert most_held(1000) < 2 * most_held(100)


def test_empty_batch():
    assert len(html_page._page_fields_arrow.func(pa.array([], pa.string()))) == 0
