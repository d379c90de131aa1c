"""Tree building: the HTML5 rules shop pages rely on."""

import pytest

from vitrine.functions.html import TreeBuilder, element_rows, flatten, page_rows, parse, straight_rows


def tree(html, keep=None):
    return [(r["tag"], r["text"], r["depth"]) for r in flatten(parse(html), keep)]


def test_implied_structure_and_void_elements():
    rows = tree("<p>a<br>b")
    assert rows[0][0] == "html" and rows[1][0] == "head" and rows[2][0] == "body"
    assert ("br", "", 3) in rows
    assert ("p", "ab", 2) in rows


def test_block_start_closes_paragraph():
    rows = tree("<p>one<div>two</div>", keep={"p", "div"})
    assert rows == [("p", "one", 2), ("div", "two", 2)]


def test_stray_end_p_creates_empty_paragraph():
    rows = tree("<p>x</p></p>", keep={"p"})
    assert rows == [("p", "x", 2), ("p", "", 2)]


def test_list_items_close_each_other():
    rows = tree("<ul><li>a<li>b</ul>", keep={"li"})
    assert rows == [("li", "a", 3), ("li", "b", 3)]


def test_unclosed_formatting_is_reconstructed_in_next_block():
    rows = tree("<div><b>bold<p>next</b>after</p></div>", keep={"b", "p"})
    assert rows == [("b", "bold", 3), ("p", "nextafter", 3), ("b", "next", 4)]


def test_nested_anchor_closes_previous_one():
    recs = [r for r in flatten(parse('<a href="1">one<a href="2">two</a>')) if r["tag"] == "a"]
    assert [(r["attrs"]["href"], r["text"], r["depth"]) for r in recs] == [("1", "one", 2), ("2", "two", 2)]


def test_script_is_raw_text_and_survives_truncation():
    rows = tree('<script>var a="</p>"; if (a<b) {', keep={"script"})
    assert rows == [("script", 'var a="</p>"; if (a<b) {', 2)]


def test_tag_cut_at_end_of_file_is_dropped():
    rows = tree('<span class="size-name"> S </spa', keep={"span"})
    assert rows == [("span", " S ", 2)]
    assert tree("<p>text<div cla", keep={"p", "div"}) == [("p", "text", 2)]


def test_entities_and_carriage_returns():
    rows = tree("<p>a&amp;b&nbsp;c\r\nd &co</p>", keep={"p"})
    assert rows == [("p", "a&b\xa0c\nd &co", 2)]


def test_title_is_escapable_raw_text():
    rows = tree("<title>a &amp; <b>b</b></title>", keep={"title", "b"})
    assert rows == [("title", "a & <b>b</b>", 2)]


def test_ordinals_ancestors_and_masked_text():
    recs = flatten(parse('<h1 class="product-name"> Linen SHIRT <span>details</span></h1>'))
    h1 = next(r for r in recs if r["tag"] == "h1")
    span = next(r for r in recs if r["tag"] == "span")
    assert h1["text"] == " Linen SHIRT details"
    assert h1["bare_text"] == " Linen SHIRT "
    assert h1["node_ord"] < span["node_ord"] <= h1["end_ord"]
    assert span["ancestors"][0] == h1["node_ord"]
    assert h1["classes"] == ["product-name"]


def test_duplicate_attribute_keeps_first():
    recs = flatten(parse('<a href="x" href="y">t</a>'), keep={"a"})
    assert recs[0]["attrs"] == {"href": "x"}


@pytest.mark.parametrize("page", [
    '<!DOCTYPE html><P Class="a\tb">x &lt; y<BR/><a href="/?a=1&amp;b=2" href="q" title=\'t\'>l</a ></p><!-- c --><i>z',
    '<script>if (a<b) "</p>"</script ><div a="1"b="2">k</div><script/>v</SCRIPT><title>&amp;</title>w',
    '<ul><li>one<li class="x">two</ul><a b="1">p<a c="2">q</a><span>r<span></span>s</span>', 'a < b </ p> &am',
])
def test_plain_tags_are_read_as_the_tokenizer_reads_them(page, monkeypatch):
    quick = [flatten(parse(page[:end])) for end in range(len(page) + 1)]
    monkeypatch.setattr(TreeBuilder, "_plain_tokens", lambda self, text: 0)
    assert quick == [flatten(parse(page[:end])) for end in range(len(page) + 1)]


# Made up for the test, like a product page of a shop.
PAGE = """<!DOCTYPE html>\r\n<html lang="uk"><head><meta charset="utf-8"><title>A &amp; b</title></head> <body><a href="/">s</a>
<section class="content-main  x" id="main"><h1 class="name"> Linen <span>new <b>!</b></span> shirt</h1><ul><li>a<li>b</li></ul>
<span class="price-value">5</span><script type="a">if (a<b) "</p>"</script></section><footer><p>c<br></footer></body></html>
"""


def test_ordinary_pages_need_no_tree():
    assert straight_rows(PAGE) == element_rows(parse(PAGE))
    assert straight_rows(PAGE, {"h1", "li"}) == element_rows(parse(PAGE), {"h1", "li"})


@pytest.mark.parametrize("piece", ["<p>", "</p>", "<li>", "<a>", "</a>", "<b>", "</div>", "<div>", "<h2>", "</ul>", "<button>", "<td>",
                                   "<pre>\n", "</body>", "<body class='y'>", "<title>", "</br>", "&amp", "<", "<!-- c -->"])
def test_pages_with_an_odd_piece_have_the_elements_of_their_tree(piece):
    for at in [at for at, sign in enumerate(PAGE) if sign == "<"] + [len(PAGE)]:
        page = PAGE[:at] + piece + PAGE[at:]
        assert page_rows(page) == element_rows(parse(page))


def test_elements_can_be_limited_by_their_classes():
    marks = {"span": [frozenset(("price-value",))], "section": [frozenset(("x", "content-main"))], "script": [frozenset()]}
    for page in (PAGE, PAGE + "<table><p>"):  # without and with a tree
        assert [row[5] for row in page_rows(page, frozenset(marks), marks=marks)] == ["section", "span", "script"]
