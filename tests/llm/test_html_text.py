import pytest

from paddock.llm.html_pages import labelled_pages
from paddock.llm.html_text import Page, extract, main_text, train, trained


def blocks(page, model):
    """Label and verdict of every block of a labelled page."""
    tree = Page(page)
    content, _ = model.marginals(tree.nodes)
    return [(tree.nodes[at].main, content[at] > 0.5) for at, _ in tree.blocks]


def test_pages_held_out_from_training_are_labelled_right():
    pages = labelled_pages(240)
    model = train(pages[:120])
    found = [b for page in pages[120:] for b in blocks(page, model)]
    assert sum(label == verdict for label, verdict in found) > 0.97 * len(found)


def test_marginals_equal_a_sum_over_all_labellings():
    from itertools import product
    from math import exp

    from paddock.llm.html_text import features
    model = trained()
    nodes = Page("<div id=main><p>Some text here.</p><nav><a href=x>x</a></nav></div>").nodes
    weight = {}
    for labels in product((0, 1), repeat=len(nodes)):
        score = sum(y * sum(model.weights.get(f, 0) for f in features(n)) for y, n in zip(labels, nodes))
        score += sum(model.pair[labels[n.parent]][y] for y, n in zip(labels[1:], nodes[1:]))
        weight[labels] = exp(score)
    expected = [sum(w for labels, w in weight.items() if labels[i]) / sum(weight.values())
                for i in range(len(nodes))]
    assert model.marginals(nodes)[0] == pytest.approx(expected, abs=1e-6)


#: A made-up page: unclosed tags, a tag inside a script, references, comments.
MESSY = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script><body>
<nav><ul><li><a href=/a>Home<li><a href=/b>News</ul></nav><!-- ad --><div class="ad">Buy now.</div>
<article><h1>Fish &amp; chips</h1><p><b>One   two
three.<br>four<p>Five&nbsp;&lt;six&gt; &eacute;&#33;</p><p></p><p>Be.</p></article>
<section class="comments"><div class="comment"><p>First!</p></div></section>
<footer>&copy; 2020"""


def test_a_messy_page():
    assert main_text(MESSY, trained()) == (
        "Fish & chips\n\nOne two three. four\n\nFive <six> é!\n\nBe.")


SAID = ["New bridge", "The council met on Monday to talk about the bridge over the river, which had been shut.",
        "Work will begin when the roads are dry."]
STORY = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*SAID)
MENU = "<a href='/'>Home</a> <a href='/n'>News</a> <a href='/s'>Sport</a>"


@pytest.mark.parametrize("page", [
    f"<body><div>{MENU}</div><div>{STORY}</div></body>",
    f"<body><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>{STORY}</body>",
    f"<body><table><tr><td>{MENU}</td><td>{STORY}</td></tr></table></body>",
    f"<body><div class='top'>{MENU}</div><div class='col'><div>{STORY}</div></div>"
    "<div class='sidebar'><p>Read more of this tomorrow.</p></div></body>",
    f"<body><nav>{MENU}</nav>{STORY}<aside><p>Read more.</p></aside><footer>&copy; 2020</footer></body>",
])
def test_short_pages_that_name_no_article(page):
    assert main_text(page, trained()) == "\n\n".join(SAID)


def test_odd_pages_have_a_defined_text(spark):
    pages = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "<<<>>", "x"), (4, "<article><p>" + "word " * 50_000, "x"), (4, MESSY, "x")],
        "page_id long, html string, TEXT string")
    rows = extract(pages).orderBy("page_id", "n_chars").collect()
    assert [r.n_chars for r in rows][:2] == [0, 0] and rows[4].n_chars == 249_999
    assert all(r.text is not None and r.n_chars == len(r.text) for r in rows)
    assert extract(pages.limit(0)).count() == 0
