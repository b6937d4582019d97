"""Test that full articles are extracted without boilerplate from synthetic pages not seen in training."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpost.llm.decision_tree import fit_tree
from ledgerpost.llm.html_blocks import FEATURES, extract_block_features, split_blocks
from ledgerpost.llm.main_text import (
    extract_main_text,
    load_labelled_pages,
    extract_page_text,
    train_block_tree,
)
from ledgerpost.llm.queries import page_texts
from tests.support import make_df, get_physical_plan, values

TITLE = "Otters are back on the canal"
PARAGRAPHS = [
    "Two otters were filmed below the old lock on Sunday, the first to be seen in the town since the tannery closed.",
    "Anglers are less pleased.",
    "The water has been getting cleaner for a decade, and eels and perch have come back in such numbers that it was "
    "only a matter of time.",
]
STORY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
PARTS = {
    "story": STORY,
    "title": TITLE,
    "lines": "<br><br>".join(PARAGRAPHS),
    "menu": "<ul><li><a href='/'>Home</a><li><a href='/n'>Nature</a><li><a href='/s'>Sport</a></ul>",
    "notice": "<p>We and our partners store information on your device to show you adverts that suit you.</p>",
    "remark": "<p>I walk along there every morning with the dog and have never seen anything but ducks.</p>",
    "small_print": "<p>Copyright the Canal Times. All rights reserved.</p>",
}
LAYOUTS = {
    "semantic tags": "<header>Canal Times</header><nav>{menu}</nav><div>{notice}</div><article>{story}"
    "<aside>{notice}</aside><form>{notice}</form><div id='comments'><article>{remark}</article></div></article>"
    "<footer>{small_print}</footer>",
    "class names": "<div class='topMenu'>{menu}</div><div id='cookie-bar'>{notice}</div><div class='text'>{story}"
    "<div class='ad_slot'>{notice}</div></div><div class='comment-list'>{remark}{remark}{remark}{remark}</div>"
    "<div class='site-footer'>{small_print}</div>",
    "no names": "<div>{menu}</div><div>{notice}</div><div><div>{story}</div><div><div>{remark}</div></div>"
    "<div>{menu}</div></div><div>{small_print}</div>",
    "all in a form": "<form><div class='has-sidebar'>{menu}<main>{story}</main>{small_print}</div></form>",
    "misleading names": "<div class='with-sidebar'><div class='post comments-open'>{story}</div>"
    "<div class='sidebar'>{notice}</div></div><div id='footer'>{small_print}</div>",
    "line breaks": "<div>{menu}</div><div><h1>{title}</h1><div>{lines}</div><div>{remark}</div></div>",
    "nothing else": "{story}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_labelled_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert extract_page_text(
        f"<html><body>{LAYOUTS[layout].format(**PARTS)}", tree
    ) == " ".join([TITLE, *PARAGRAPHS])


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n\t<b>b</b>c<br>d </p><p> </p>e", ["a bc d", "e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &unknown;",
            ["<p> &amp; é😀 © &unknown;"],
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button>",
            ["b"],
        ),
        ("</div></b><div><p><b>a<p>b</div>c < d<![x]>", ["a", "b", "c < d"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["white space", "references", "not text", "hidden", "broken", "deep"],
)
def test_split_blocks_handles_edge_case_markup(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_block_features_include_adjacent_blocks():
    blocks = split_blocks(
        "<p><a href=x>ab</a></p><p>ab cd <a href=x>efghi</a></p><p>a b</p>"
    )
    features = dict(zip(FEATURES, extract_block_features(blocks)[1]))
    actual = [
        (features[f"words{suffix}"], features[f"link_density{suffix}"])
        for suffix in ("_before", "", "_after")
    ]
    assert actual == [(1, 1.0), (3, 0.5), (2, 0.0)]


def test_decision_tree_generalises_to_unseen_rows():
    features = np.random.default_rng(0).integers(0, 10, (1200, 3)).astype(float)
    labels = (features[:, 0] > 4) & (features[:, 2] < 7) | (features[:, 1] == 9)
    tree = fit_tree(features[:1000], labels[:1000], depth=5, least_leaf=1)
    assert [tree.predict(row) for row in features[1000:]] == labels[1000:].tolist()


def test_custom_training_labels_change_extracted_text(spark):
    rows = [("<p>plain text</p><p><a href=x>a link</a></p>", ["a link"])] * 4 + [
        (None, None)
    ]
    link_text_tree = train_block_tree(
        make_df(spark, "html string, main_blocks array<string>", rows)
    )
    assert (
        extract_page_text(
            "<p>other words</p><p><a href=y>go on</a></p>", link_text_tree
        )
        == "go on"
    )


def test_handles_null_empty_long_and_duplicate_pages_with_column_collision(spark, tree):
    long_html = "<article>" + f"<p>{PARAGRAPHS[0]}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, PARTS["menu"]),
        (None, long_html),
        (None, long_html),
    ]
    pages_df = make_df(spark, "page_id long, html string", rows).withColumn(
        "text", F.lit(7)
    )

    extracted_df = extract_main_text(pages_df, tree)

    full_text = " ".join([PARAGRAPHS[0]] * 5000)
    assert values(extracted_df, "page_id", "text") == [
        (None, full_text),
        (None, full_text),
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert (
        extracted_df.columns == pages_df.columns
        and extract_main_text(pages_df.limit(0), tree).collect() == []
    )


def test_page_texts_extracts_all_articles_in_single_pass(spark, sample_tables):
    expected = []
    for page in spark.read.parquet(f"{sample_tables}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    extracted_df = page_texts(spark, sample_tables)
    assert sorted(extracted_df.collect()) == sorted(expected)
    assert (
        "Exchange" not in get_physical_plan(extracted_df)
        and get_physical_plan(extracted_df).count("extracted(") == 1
    )
