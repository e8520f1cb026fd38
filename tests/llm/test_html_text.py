"""Main text of pages.  The pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from starmart.llm.html_text import extract_main_text, main_text

ARTICLE = ("<h1>Title &amp; more</h1><p>First  <b>bold</b>\n text.<br>Next<p>Second "
           "<a href='/x'>linked</a> one.</p><p>Ok.</p>")
TEXT = "Title & more\nFirst bold text. Next\nSecond linked one.\nOk."
MENU = "<ul><li><a href='/1'>Home of all</a></li><li><a href='/2'>News</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav>"
    f"<div class='ad'>Buy this now.</div><article>{ARTICLE}</article><footer>&copy; me</footer>",
    f"<body><header><p>Site name here</p></header><ARTICLE>{ARTICLE}<div class='share'>Share it"
    f"</div><form>Mail <input></form></ARTICLE><aside>More</aside><section id=comments>"
    f"<article class='comment'>I disagree.</article></section></body>",
    f"<script>var t='</p>';if(a<b){{}}</script><div>{MENU}</div>{MENU}<div id='main'>{ARTICLE}</div>"
    f"{MENU}{MENU}<p>Elsewhere</p><!-- <p>no</p> -->",
    f"<nav>{MENU}<article>{ARTICLE}",
])
def test_keeps_the_article_and_nothing_else(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("furniture", [
    "<p class=ad>Buy", "<ul><li class=ad>Buy<li>Two.</ul>", "<svg width='1'/>",
    "<div><p class=ad>Buy</div>", "<table><tr><td class=ad>Buy<td>Two.<tr><td>Three.</table>",
])
def test_furniture_without_end_tag_ends_where_browsers_end_it(furniture):
    found = main_text(f"<article><p>One.</p>{furniture}<p>Four.</p><p>Five.</p></article>")
    inner = [word for word in ("Two.", "Three.") if word in furniture]
    assert found.split("\n") == ["One.", *inner, "Four.", "Five."]


@pytest.mark.parametrize("start", [
    "<h2 id='related-work'>", "<h2 id=search>", "<section id='search-methods'>",
    "<section id=notice>", "<div class='naval-history'>", "<div class='text no-sidebar'>",
    "<div data-id='menu'>",
])
def test_names_that_only_contain_a_furniture_word_keep_their_text(start):
    end = start[1:-1].split()[0]
    page = f"<article><p>{'One. ' * 9}</p>{start}Two.</{end}><p>Three.</p></article>"
    assert "Two." in main_text(page).split("\n")


@pytest.mark.parametrize("names", [
    "class=ad", "class='box site-footer'", "class=related-posts", "role=search", "id=comments"])
def test_furniture_by_whole_names_is_dropped(names):
    page = f"<article><p>{'One. ' * 9}</p><div {names}>Two.</div><p>Three.</p></article>"
    assert "Two." not in main_text(page)


@pytest.mark.parametrize("start", ["<div class='content no-sidebar'>", "<div class=modal>", "<form>",
                                   "<article><div class='share'>"])
def test_a_block_with_most_of_the_text_is_kept(start):
    assert main_text(f"<body>{start}{ARTICLE}</{start.split('<')[-1].split()[0].strip('>')}><p class=ad>Buy.</p>") == TEXT


@pytest.mark.parametrize("page", [
    "<section><h2>A</h2><p>One.</p></section><section><h2>B</h2><p>Two.</p></section>",
    "<div><div><p>A</p></div></div><div><div><p>One.</p></div></div><div><p>B</p><p>Two.</p></div>",
    "<table><tr><td>A</td></tr><tr><td>One.</td></tr></table><table><tr><td>B<tr><td>Two.</table>",
])
def test_markup_without_white_space_makes_no_gaps(page):
    assert main_text(page) == main_text(page.replace("><", ">\n<")) == "A\nOne.\nB\nTwo."


@pytest.mark.parametrize("page", [
    "<div id=story><p>One.</p>{}<p>Two.</p></div>", "<p>One.</p>{}<p>Two.</p>",
    "<main><div><p>One.</p></div>{}<section><p>Two.</p></section></main>",
    "<div><section><p>One.</p></section>{}<section><p>Two.</p></section></div>",
])
def test_links_between_passages_keep_both(page):
    found = main_text(f"{MENU}{MENU}{MENU}<div id=x>{page.format(MENU * 3)}</div>{MENU * 3}<p>No")
    assert [line for line in found.split("\n") if "." in line or line == "No"] == ["One.", "Two."]


@pytest.mark.parametrize("page", [
    "<article>{}</article>", "<div id=story>{}</div>", "{}",
    "<div><h1><a href='/t'>Title</a></h1><section><p>One.</p><p>Two.</p></section>"
    "<p><a href='/s'>Source</a></p></div>"])
def test_linked_blocks_at_the_ends_are_kept(page):
    text = ("<h1><a href='/t'>Title</a></h1><p>One.</p><p>Two.</p><p><a href='/s'>Source</a></p>")
    assert main_text(MENU + page.format(text) + MENU) == "Title\nOne.\nTwo.\nSource"


TEASER = "<article><h3><a href='/t'>Other</a></h3><p>Read it.</p></article>"


@pytest.mark.parametrize("page", [
    "<main><div>{}</div>{}</main>", "<main>{}{}</main>", "<div id=a>{}</div><section>{}</section>",
    "<main><div>{}</div><div class=cards>{}</div></main>"])
def test_teaser_articles_do_not_replace_the_story(page):
    assert main_text(page.format(ARTICLE, TEASER * 6)) == TEXT
    assert main_text(page.format(ARTICLE, TEASER)) == TEXT


def test_an_article_within_the_story_is_kept():
    found = main_text(f"<div><p>{'One. ' * 9}</p>{TEASER}<p>Two.</p></div>{TEASER}")
    assert found.split("\n")[1:] == ["Other", "Read it.", "Two."]


STORY = ("<p>The harbour opened again on Monday after a week of storms.</p>"
         "<p>Ships had waited outside, their crews short of water.</p><h2 class='header'>Later</h2>"
         "<p>By noon the first of them had been unloaded.</p>")
STORY_TEXT = ("Harbour opens\nThe harbour opened again on Monday after a week of storms.\nShips had "
              "waited outside, their crews short of water.\nLater\nBy noon the first of them had been "
              "unloaded.")
TITLE = "<h1>Harbour opens</h1>"


# Whole pages in the manner of common site builders, all made up.
@pytest.mark.parametrize("page", [
    f"<div class='site-header'><p>Daily Gull</p></div><main><header>{TITLE}</header>{STORY}</main>",
    f"<div id='header'>Daily Gull</div><div id='content'>{TITLE}{STORY}</div>"
    "<div id='comments' class='user-comments'><p>So true, I was there myself.</p></div>",
    f"<div class='header'><span>Daily Gull</span></div><article><header class='entry-header'>{TITLE}"
    f"</header><div class='entry-content'>{STORY}</div></article>"
    "<ol class='commentlist'><li><div class='comment-body'>So true.</div></li></ol>",
    f"<header id='masthead'><p>Daily Gull</p></header><article>{TITLE}<div id='advert'>Buy boats.</div>"
    f"{STORY}</article>",
    f"<main><article>{TITLE}<div class='ad-slot-1'>Buy boats.</div>{STORY}<ins class='adsbygoogle'>"
    "Cheap sails</ins></article></main>",
    f"<div class='warning-notice'>We use cookies here.</div><div class='post'><div class='post-header'>"
    f"{TITLE}</div><div class='post-body'>{STORY}</div></div>"
    "<div class='newsletter-signup'><p>Get the Gull by mail.</p></div>",
    f"<article>{TITLE}{STORY}</article><section>" + "<article><h3><a href='/x'>Whale seen</a></h3>"
    "<p>Off the coast.</p></article>" * 5 + "</section>",
    f"<body><div class='wrapper'><div class='topbar'>Call us now</div><header class='post-header'>{TITLE}"
    f"</header><section>{STORY}</section></div><div class='site-footer'>Gull Ltd</div>",
    f"<table><tr><td class='sidebar'>Daily Gull</td><td><div>{TITLE}{STORY}</div></td></tr></table>",
    f"<main><article>{TITLE}{STORY}<section class='reader-comments'><p>So true.</p></section>"
    "<div id='disqus_thread' class='disqus'>Loading</div></article></main>",
])
def test_pages_of_common_site_builders(page):
    assert main_text(page) == STORY_TEXT


@pytest.mark.parametrize("part", ["<a ", "<!", "<a<", "<a \"", "<p class='", "<svg ", "</"])
def test_broken_tags_are_read_in_linear_time(part):
    started = time.process_time()
    main_text(part * (300_000 // len(part)))
    assert time.process_time() - started < 5


def test_odd_pages(spark):
    pages = [None, "", "<p>", "plain words", "a < b & c", "<article></article>", "<p>x" + "y" * 10**6]
    df = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "i int, html string")
    found = [row[0] for row in df.orderBy("i").select(extract_main_text(df["html"])).collect()]
    assert found == ["", "", "", "plain words", "a < b & c", "", "x" + "y" * 10**6]
