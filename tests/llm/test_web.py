"""Page text, URL lists and licences on small made-up rows."""

from __future__ import annotations

import textwrap
import time
from datetime import datetime

import pytest

from shipwise.llm.licenses import GNU_HEADER, HEADERS, license_templates, scan_licenses
from shipwise.llm.main_text import extract_main_text, main_text
from shipwise.llm.url_lists import judge_captures

PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a>Menu</a></nav>
<div id="cookie-notice">We use cookies, accept. All of them, please.</div>
<div class="wrap"><div class="content"><h2>The title</h2><p>First <b>para</b>graph, of text;<br>long enough. Yes.<p>Second &amp; last, with&nbsp;more. Text.
<ul><li>one<li>two</ul><form>Mail <input></form></div><aside>Side, text. Long, too.</aside></div>
<section class="comments"><p>Nice post, really. I agree, with all.</p></section><footer>&copy; us</footer><script>if (a < b) "</p>"</script></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "The title\n\nFirst paragraph, of text; long enough. Yes.\n\nSecond & last, with more. Text.\n\none\n\ntwo"


ARTICLE = """<h2 id="related-work">Related work</h2><p>First paragraph, of text; long enough. Yes, it is.</p><p id="search-methods">Second, with more. Text, too.</p>"""
REST = """<div class="sidebar"><p>Side, text.</p></div>"""


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div class="post has-comments"', 'div id="page-with-banner"'])
@pytest.mark.parametrize("inner", ["div", "article", "main"])
def test_layout_wrappers_keep_their_article(wrapper, inner):
    page = f"<body><p>Plain line</p><{wrapper}><{inner}>{ARTICLE}</{inner}>{REST}</div></body>"
    text = main_text(page)
    assert "Related work\n\nFirst paragraph, of text; long enough. Yes, it is.\n\nSecond, with more. Text, too." in text and "Side" not in text


def test_teasers_are_no_article():
    teasers = '<div class="related">' + "<article><p>Other news, here.</p></article>" * 3 + "</div>"
    text = main_text(f'<body><div class="content-sidebar-wrap"><article>{ARTICLE}</article>{teasers}</div></body>')
    assert text.startswith("Related work") and "Other" not in text


def test_long_comments_are_no_article():
    comments = "<p>Nice post, really. I agree, with all of it, and more.</p>" * 30
    text = main_text(f'<body><div>{ARTICLE}</div><div id="comments">{comments}<article><p>Me too, I think. Yes.</p></article></div></body>')
    assert text.startswith("Related work") and "Nice" not in text and "Me too" not in text


@pytest.mark.parametrize("markup", ["<a ", "<div>some text, here.", "<div class=menu>some text.", "<div>x</td>", "<span>x"])
def test_broken_markup_takes_time_in_proportion(markup):
    began = time.process_time()
    main_text(markup * (1_000_000 // len(markup)))
    assert time.process_time() - began < 10


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain é", "x"), (4, "<div>" * 3000 + "deep", "x"), (5, "<!-- open", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in found] == [(1, "", 0), (2, "", 0), (3, "plain é", 7), (4, "deep", 4), (5, "", 0)]


def test_captures_are_judged_at_fetch_time(spark):
    day = lambda n: datetime(2024, 1, n)
    log = [("spam", "Bad.org", "add", day(3)), ("spam", "bad.org", "remove", day(6)), ("spam", "bad.org", "add", day(9)), ("ads", "x.bad.org", "add", day(1)), (None, "a.org", "add", day(1))]
    urls = [("http://x.bad.org/a", 2), ("https://u@X.BAD.org.:80/a", 3), ("//bad.org", 5), ("http://bad.org", 6), ("http://bad.org", 20), ("http://notbad.org", 4), ("bad", 4), (None, 4)]
    captures = spark.createDataFrame([(i, u, day(d), "x") for i, (u, d) in enumerate(urls)], "id int, url string, fetched_at timestamp, lists string")
    entries = spark.createDataFrame(log, "list string, host string, action string, listed_at timestamp")
    found = {r["id"]: r["lists"] for r in judge_captures(captures, entries).collect()}
    assert found == {0: ["ads"], 1: ["ads", "spam"], 2: ["spam"], 3: [], 4: ["spam"], 5: [], 6: [], 7: []}


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "Intro words\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/x.py", "print"),
        ("a/y.py", None),
        ("a/b/z.py", "This work is licensed under the GNU General Public License, version 3."),
        ("top.py", "the version of the work is under this"),
        (None, "Released under the MIT License."),
    ]
    rows = spark.createDataFrame([(p, t, "x") for p, t in files], "path string, text string, license string")
    found = {r["path"]: (r["license"], r["license_from"]) for r in scan_licenses(rows).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "file"),
        "a/b/COPYING": ("Apache-2.0", "file"),
        "a/b/c/x.py": ("Apache-2.0", "a/b"),
        "a/y.py": ("MIT", "a"),
        "a/b/z.py": ("GPL-3.0", "file"),
        "top.py": (None, None),
        None: (None, None),
    }


def licenses_of(spark, texts):
    rows = spark.createDataFrame([(f"d{i}/x", t) for i, t in enumerate(texts)], "path string, text string")
    return [r["license"] for r in sorted(scan_licenses(rows).collect(), key=lambda r: int(r["path"][1:-2]))]


def test_a_notice_that_many_files_carry_is_found(spark):
    prose = [f"Some words about the topic {i} and the weather." for i in range(40)]
    assert licenses_of(spark, ["Licensed under the Apache License, Version 2.0."] * 20 + prose) == ["Apache-2.0"] * 20 + [None] * 40


def test_wrapped_headers_and_near_variants(spark):
    wrapped = lambda text, mark: "\n".join(mark + line for line in textwrap.wrap(" ".join(text.split()), 60)) + "\n\nimport os\nprint(os.name)\n"
    gnu = lambda name, version: wrapped(GNU_HEADER.format(name=f"GNU {name} Public License", version=version), " * ")
    cases = {
        "Apache-2.0": wrapped("Copyright 2020 Some Body. " + HEADERS[0][1], "// "),
        "GPL-2.0": gnu("General", "2"),
        "GPL-3.0": gnu("General", "3"),
        "LGPL-2.1": gnu("Lesser General", "2.1"),
        "LGPL-3.0": gnu("Lesser General", "3"),
        "AGPL-3.0": gnu("Affero General", "3"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "BSD-2-Clause": "# SPDX-License-Identifier: BSD-2-Clause\nimport os",
    }
    short = ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU Lesser General Public License, version 3.", "Licensed under the Apache License, Version 7.0."]
    assert licenses_of(spark, [*cases.values(), *short]) == [*cases, "GPL-2.0", "LGPL-3.0", None]


def test_whole_license_texts(spark):
    texts = {r["license"]: r["text"] for r in license_templates(spark).filter("length(text) > 600 and needs = ''").collect()}
    assert {"ISC", "MIT", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "Unlicense", "GPL-2.0", "LGPL-2.1"} <= set(texts)
    assert licenses_of(spark, ["Copyright (c) 2020 Some Body\n\n" + "\n".join(textwrap.wrap(t, 70)) for t in texts.values()]) == list(texts)
