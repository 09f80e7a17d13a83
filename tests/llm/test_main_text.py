"""Main text of pages: marked articles, pages without such marks, and odd markup."""

import re
from html import unescape

import numpy as np

from kolam.llm.boosting import fit_trees
from kolam.llm.main_text import extract_main_text, learn_main_text


def test_trees_learn_an_interaction():
    r = np.random.default_rng(1)
    rows = r.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) & (rows[:, 2] > 0.3)).astype(int)
    trees = fit_trees(rows[:2000], labels[:2000])
    assert ((trees.log_odds(rows[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    trees = learn_main_text(pages)
    for page in extract_main_text(pages, trees).collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", lambda m: "" if m[0].strip("</>") in ("b",) else " ", article)).split())
        assert page.text == expected and page.n_chars == len(expected)

    # Made-up pages with parts that the training pages lack.
    story = "<p>A long first paragraph of the story &amp; more,   with <i>ital</i>ics, that goes on for some time.</p><p>Another paragraph that closes the story for good, quietly.</p>"
    plain = "A long first paragraph of the story & more, with italics, that goes on for some time. Another paragraph that closes the story for good, quietly."
    odd = [
        (1, f"<body><header><a href=/>Home</a></header><main><h1>Title</h1>{story}</main><aside>See also</aside><div class='cookie-notice'>We use cookies</div></body>", "Title " + plain),
        (2, f"<article>{story}<section id=comments><p>First!</p></section></article><form><p>Your name</p></form><script>x='</p><article>no'</script>", plain),
        (3, None, ""), (4, "", ""), (5, "<!-- only <p>a</p> comment", ""), (6, "<nav><a href='x'>Menu</a></nav>", ""),
        (7, "<article><ul><li>one<li>two</ul>a < b <br>c</article", "one two a < b c</article"),
    ]
    # Names that tell a state of the page or belong to the article itself.
    named = [
        f"<body class='single has-sidebar'><div class=content>{story}</div><div class=sidebar>Elsewhere</div></body>",
        f"<body><div class='no-comments'><article>{story}</article></div><footer>End</footer></body>",
        f"<body><article class='post comments-open'>{story}</article><nav><a href=/>Home</a></nav></body>",
        f"<body><main><article class='recipe cookie'>{story}</article></main><div class=ad>Buy</div></body>",
        f"<body><form id=page><article>{story}</article></form><div id=comments><article class=comment-body>First!</article></div></body>",
    ]
    odd += [(10 + i, html, plain) for i, html in enumerate(named)]
    odd += [(20, f"<article><div class='entry-header'><h1>Title</h1></div>{story}<div class='entry-footer share'>Share</div></article>", "Title " + plain)]
    got = extract_main_text(spark.createDataFrame([x[:2] for x in odd], "page_id long, html string"), trees).collect()
    assert {x.page_id: x.text for x in got} == {i: t for i, _, t in odd}
    assert extract_main_text(pages.where("false"), learn_main_text(pages.where("false"))).count() == 0
