import time

import pytest

from ridelens.llm.page_text import extract_page_text, page_to_text

PAGES = {
    "<p>a<p>b <b>c</b>d<br>e": "a\n\nb cd\ne",
    "x<ul><li>a<li>b<ol start=3><li>c<li><p>d</p></ol><li>e</ul>y": "x\n\n- a\n- b\n  3. c\n  4. d\n- e\n\ny",
    "<table><tr><td>ab<td>c<tr><th>d<th>efg</table>after": "ab  c\nd   efg\n\nafter",
    "a<div style='display: none'>no</div><span hidden>no</span><template>no</template><div>b<div>c</div></div>d": "a\nb\nc\nd",
    "<head><title>no</title></head><pre>a\n  b</pre> &amp; &lt;b&gt;<script>'</p>'</script>": "a\n  b\n\n& <b>",
    "</p></b>a<!-- no --><a href='x>y'>b</a": "ab",
    "<textarea><b></textarea>": "<b>",
    """<a href="x"">text</a> <i title="y">more</i>""": "text more",
    """<p title=don't>a<p>it's <a href=x?y="z>b</a> <a title = 'c>d'>e</a>""": "a\n\nit's b e",
    "<table><tr><form><td>a<td>b</form><tr>c <b>d</b><td>e<td>f</table>": "a  b\nc d\ne  f",
    "<html><head><title>no</title><meta name=x>\n<p>a": "a",
    "<head><template><p>no</p></template><link rel=x>a<p>b": "a\n\nb",
    "a <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> b": "a x=2 b",
    "<p>a<svg><title/><desc>no</desc><defs><text>no</text></defs>no<g><path d='x'/><text>b</text><text>c</text></g></svg>d": "a\nb\nc\nd",
    "<svg><defs><p>a": "a",
    "a <select><option>no<option selected>b<option>no</select> c <select><option>d<option>no</select>": "a b c d",
    "<select multiple><option>a<option>b</select>c": "a\nb\nc",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_visible_text(html):
    assert page_to_text(html) == PAGES[html]


def test_broken_and_deep_pages_take_no_long():
    start = time.process_time()
    deep = "<div>" * 50_000 + "a" + "<p>" * 50_000
    assert page_to_text(deep) == "a"
    assert page_to_text("<table><tr><td>x" * 5_000).split() == ["x"] * 5_000
    for text in ("<a " * 50_000, "<!--" * 50_000, '<a b="' * 30_000, "<" * 100_000, "<script>" * 20_000):
        page_to_text(text)
    assert time.process_time() - start < 20


def test_table_of_pages(spark):
    rows = [(1, "<p>a", "u", "old"), (1, "<p>a", "u", "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, page_text string")
    out = extract_page_text(pages)
    assert out.columns == ["page_id", "url", "page_text"]
    assert sorted(tuple(map(str, r)) for r in out.collect()) == [("1", "u", "a"), ("1", "u", "a"), ("None", "None", "")]
    assert extract_page_text(pages.limit(0)).count() == 0
