"""Main text of made-up pages."""

import os

from mailstats.llm import main_text
from mailstats.llm.page_blocks import blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class=home><header class="site"><div>My site</div><nav><ul><li><a href="/">Home</a></li><li><a href=x>About</a>
</ul></nav></header><div class="cookie notice">We use cookies <button>Accept</button></div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>&nbsp;text<br>goes   on, with 1 &lt; 2 and a long enough line of words.
<p>Second paragraph of the story, which has more than a few words in it too.</p><!-- <p>hidden</p> -->
<blockquote>Quoted words from somebody who said them at some length.</blockquote></article>
<aside class="sidebar"><h3>Related</h3><p>Other story</p></aside>
<section class="comments"><div class="comment"><p>Nice article, thanks for posting it!</p></div></section>
<form><label>Email</label><input name=e></form><footer>&copy; Site"""

TEXT = ("A & B\n\nFirst bold text goes on, with 1 < 2 and a long enough line of words.\n\n"
        "Second paragraph of the story, which has more than a few words in it too.\n\n"
        "Quoted words from somebody who said them at some length.")


def test_pages(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (4, "w", "<p", "x"), (5, "w", "<div " * 3000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in main_text.main_text(pages).collect()}
    assert got == {1: ("u", TEXT, len(TEXT)), 2: (None, "", 0), 3: ("v", "", 0), 4: ("w", "", 0), 5: ("w", "", 0)}
    assert main_text.main_text(pages.where("false"), labeller=main_text.Labeller()).count() == 0


def test_new_layouts_are_labelled():
    labeller, pages = main_text.train(), main_text.layouts(200, seed=50)
    found = labeller.label([page for page, _ in pages], {})
    right = [a == b for labels, (_, wanted) in zip(found, pages) for a, b in zip(labels, wanted)]
    assert sum(right) > 0.98 * len(right)


def test_blocks_of_broken_markup():
    assert [b.text for b in blocks("a<p class='x>b</p>c' >d<b>e</b>f<li>g<li>h<script>i")] == ["a", "def", "g", "h"]
    assert [b.text for b in blocks("<" * 5000)] == ["<" * 5000]


def test_text_after_hidden_elements_stays():
    texts = lambda page: [b.text for b in blocks(page)]
    for tag in ("<svg class=icon />", "<object data=x>", "<noscript>", "<template>", "<svg>", "<object/>"):
        name = tag.strip("</>").split()[0]
        assert texts(f"<p>a</p>{tag}<p>b</p>") == ["a", "b"]
        assert texts(f"<p>a</p>{tag}<p>b</p>{tag}<p>c") == ["a", "b", "c"]
        assert texts(f"<p>a</p>{tag}<p>b</p><{name}>no</{name}><p>c") == ["a", "b", "c"]
        assert texts(f"<p>a</p><{name}>no<i>no</i></{name}><p>b") == ["a", "b"]
    assert texts("a<svg><svg/>no<svg>no</svg>no</svg>b") == ["ab"]
    assert texts("a<noscript><iframe></noscript>b") == ["ab"]
    assert texts("a<script src=x />no</script>b<style>no") == ["ab"]
    assert texts("<object>a" * 20_000) == ["a" * 20_000]
    assert texts("<p>Click <svg><path d=x></path></svg> to go on.</p>") == ["Click to go on."]
    assert texts("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> holds.</p>") == ["So x=2 holds."]


def test_all_pages_of_a_table(spark, small_tables):
    pages = spark.read.parquet(os.path.join(small_tables, "pages.parquet"))
    rows = main_text.main_text(pages).collect()
    assert len(rows) == pages.count()
    assert all(r.n_chars == len(r.text) > 0 for r in rows)
