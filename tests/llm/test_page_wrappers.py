"""Names on wrappers around a page don't hide its article; the pages are made up for the tests."""

import pytest

from changefold.llm import main_text

TEXT = "A sentence that belongs to the article and is long enough to count, with a few more words."
PARTS = f"""<header class="site-header"><a href="/">Home</a></header><div class="story"><h1>Rivers</h1><p>{TEXT}</p><p>{TEXT}</p></div>
<div class="sidebar"><p>More from us today</p></div><footer class="site-footer">All rights reserved</footer>"""


@pytest.mark.parametrize(
    "page",
    [
        f'<body><div class="site">{PARTS}</div></body>',
        f'<body class="has-sidebar">{PARTS}</body>',
        f'<body><form method="post" action="/">{PARTS}</form></body>',
        f'<body><div class="with-sidebar"><div id="menu-page">{PARTS}</div></div></body>',
    ],
)
def test_wrappers_do_not_count_against_the_article(page):
    assert main_text.extract(page, main_text.learn()) == f"Rivers\n{TEXT}\n{TEXT}"


def test_comments_longer_than_the_article_stay_out():
    page = f'<body><div class="story"><p>{TEXT}</p></div><div class="comments">{"<p>I was there and saw it all.</p>" * 20}</div></body>'
    assert main_text.extract(page, main_text.learn()) == TEXT


def test_an_article_keeps_its_title_and_closing_links():
    links = "".join(f'<li><a href="/{w}">{w} of the river</a></li>' for w in ("Maps", "Depths", "Bridges"))
    page = f"""<body><nav><a href="/">Home</a></nav><article><div class="entry-header"><h1>Rivers</h1></div>
    <p>{TEXT}</p><p>{TEXT}</p><h2>See also</h2><ul>{links}</ul></article><ul class="menu">{links}</ul></body>"""
    expected = f"Rivers\n{TEXT}\n{TEXT}\nSee also\nMaps of the river\nDepths of the river\nBridges of the river"
    assert main_text.extract(page, main_text.learn()) == expected


def test_an_unnamed_menu_in_a_wrapper_stays_out():
    links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Travel"))
    page = f"<body><div><ul>{links}</ul><p>{TEXT}</p><p>{TEXT}</p></div></body>"
    assert main_text.extract(page, main_text.learn()) == f"{TEXT}\n{TEXT}"
