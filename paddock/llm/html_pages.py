"""Labelled pages that the main-text model learns from.

Each page is put together from parts that web pages are made of. A part is a
piece of HTML; the parts of ``ARTICLES`` are main text, those of ``AROUND`` are
not. Elements that hold main text carry the attribute ``data-main``.
"""

from __future__ import annotations

from itertools import cycle, islice

#: Their number is odd, so that each comes up in every place of the two-part patterns below.
SENTENCES = [
    "The town council met on Monday to discuss the new bridge over the river.",
    "Rain.", "He agreed, and the work began in the spring of that year, when the roads were dry.",
    "Prices rose by 3 percent, while wages stayed where they had been for a decade or more.",
    "A second visit, she said, would tell them whether the wells had filled again.",
    "It is not known who built the older of the two towers.", "Why now?",
    "Readers of the first volume will know the story of the lighthouse and its keeper, who left one "
    "night without a word and was seen again only after the war, in another country.",
    "Nobody had told the ferryman, so he waited until dark.",
]

#: Main text: what opens it, how a paragraph is written, and what closes it.
ARTICLES = [
    ("<article data-main><h1>{0}</h1>", "<p>{0}</p>", "</article>"),
    ("<article class='post' data-main><h1>{0}</h1>", "<p><b>{0}<br>", "</article>"),
    ("<main><article data-main><header><h1>{0}</h1></header>", "<p>{0} <a href='/x'>{1}</a></p>",
     "</article></main>"),
    ("<div id='content' data-main><h2>{0}</h2>", "<p>{0}</p>", "</div>"),
    ("<div class='article-body' data-main>", "<div>{0}</div>", "</div>"),
    ("<div class='post-content entry' data-main><h1>{0}</h1>", "<p>{0}</p><ul><li>{1}</li><li>{0}</li></ul>",
     "</div>"),
    ("<main data-main><h1>{0}</h1>", "<p>{0}</p><blockquote>{1}</blockquote>", "</main>"),
    ("<section class='story text' data-main><h1>{0}</h1>", "<p>{0}</p><h2>{1}</h2>", "</section>"),
    ("<div class='main'><div class='text' data-main>", "<p>{0}</p><pre>{1}</pre>", "</div></div>"),
    ("<article data-main><h1>{0}</h1>", "<p>{0}</p><figure><img src='a'><figcaption>{1}</figcaption></figure>"
     "<table><tr><td>{1}</td><td>{0}</td></tr></table>", "</article>"),
    # without an element or class that names it
    ("<div data-main><h1>{0}</h1>", "<p>{0}</p>", "</div>"),
    ("<h1 data-main>{0}</h1>", "<p data-main>{0}</p>", ""),
    ("<table><tr><td data-main><h1>{0}</h1>", "<p>{0}</p>", "</td></tr></table>"),
    ("<div data-main><div><h2>{0}</h2>", "<p>{0}</p><p>{1}</p>", "</div></div>"),
]

BEFORE = [
    "<nav><ul><li><a href='/a'>{0}</a></li><li><a href='/b'>{1}</a></li><li><a href='/c'>x</a></li></ul></nav>",
    "<header class='site-header'><a href='/'>{1}</a><p>{0}</p></header>",
    "<div class='ad'>{0}</div>",
    "<div id='header'><h1>{1}</h1><div class='menu'><a href='/a'>{0}</a> <a href='/b'>{1}</a></div></div>",
    "<div class='cookie-notice'><p>{0}</p><button>{1}</button></div>",
    "<ul class='breadcrumb'><li><a href='/a'>{0}</a></li><li>{1}</li></ul>",
    "<form class='search'><label>{1}</label><input name='q'><p>{0}</p></form>",
    "<div class='banner promo'><p>{0}</p></div>",
    "<div role='navigation' class='navbar'><a href='/a'>{0}</a><a href='/b'>{1}</a></div>",
    "<div class='notice alert'>{0}</div>",
    "<div><a href='/a'>{1}</a> <a href='/b'>x</a> <a href='/c'>{0}</a></div>",
    "<ul><li><a href='/a'>{1}</a></li><li><a href='/b'>x</a></li></ul>",
    "<table><tr><td><a href='/a'>{1}</a> <a href='/b'>{0}</a></td></tr></table>",
]

AFTER = [
    "<footer>&copy; {0} &middot; {1}</footer>",
    "<aside class='sidebar'><h3>{1}</h3><p>{0}</p><ul><li><a href='/a'>{0}</a></li></ul></aside>",
    "<section class='comments'><h2>{1}</h2><div class='comment'><p>{0}</p></div><div class='comment'>"
    "<p>{1}</p></div></section>",
    "<div class='advert sponsored'><p>{0}</p></div>",
    "<div id='comments'><ol><li class='comment reply'><p>{0}</p><p>{1}</p></li></ol></div>",
    "<div class='related share social'><h4>{1}</h4><a href='/a'>{0}</a><a href='/b'>{1}</a></div>",
    "<div class='newsletter'><form><p>{0}</p><input><button>{1}</button></form></div>",
    "<div id='footer' class='copyright legal'><p>{0}</p><p><a href='/a'>{1}</a></p></div>",
    "<div class='sidebar widget'><p>{0}</p><p>{1}</p></div>",
    "<aside><p>{0}</p></aside>",
    "<div class='ads'>{0}</div>",
]

#: Parts that stand inside the element of the main text without being part of it.
WITHIN = ["", "", "", "<div class='ad' data-other>{0}</div>", "",
          "<aside data-other><p>{0}</p></aside>", "<nav class='share' data-other><a href='/a'>{1}</a></nav>",
          "<section class='comments' data-other><h3>{1}</h3><div class='comment'><p>{0}</p></div></section>",
          "<footer data-other><p>{0}</p></footer>", "<form class='newsletter' data-other><p>{0}</p></form>"]


def labelled_pages(count: int = 240) -> list[str]:
    """``count`` pages, each another mixture of the parts and of 1 to 12
    paragraphs."""
    said = cycle(SENTENCES)

    def filled(part: str) -> str:
        return part.format(*islice(said, 2))

    pages = []
    for i in range(count):
        opening, paragraph, closing = ARTICLES[i % len(ARTICLES)]
        body = [filled(paragraph) for _ in range(1 + i * 5 % 12)]
        body.insert(len(body) * (i % 3) // 2, filled(WITHIN[i // 3 % len(WITHIN)]))
        around = [filled(BEFORE[(i * 3 + k) % len(BEFORE)]) for k in range(i % 4)]
        under = [filled(AFTER[(i * 7 + k) % len(AFTER)]) for k in range(1 + i % 3)]
        whole = "".join([*around, filled(opening), *body, closing, *under])
        if i % 4 == 0:
            whole = f"<div class='wrapper'>{whole}</div>"
        pages.append(f"<html><head><title>x</title></head><body>{whole}</body></html>")
    return pages
