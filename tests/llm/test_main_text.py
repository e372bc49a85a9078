"""Test main text extraction on synthetic pages, with and without semantic markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lull.llm.html_blocks import blocks_of
from lull.llm.main_text import (
    BlockRules,
    BlockLabel,
    select_content_blocks,
    extract_main_text,
)
from tests.llm.corpora import frame
from tests.support import collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
PROSE = " ".join(
    ["The river was high in the spring, and it carried the bridge to the sea."] * 4
)
OTHER_PROSE = PROSE.replace("river", "tide")
MEDIUM_PROSE = (
    "It was the only road to the town, and the people had to wait for a boat all day."
)
KEYWORDS = (
    "cheap flights hotels insurance rental cars cruises holiday deals tickets visas"
)
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">About us</a></div>'


def main_text(html):
    return " ".join(
        block.text for block in select_content_blocks(blocks_of(html), BlockRules())
    )


@pytest.mark.parametrize(
    "html, label",
    [
        (PROSE, BlockLabel.CONTENT),
        (MEDIUM_PROSE, BlockLabel.LIKELY),
        ("A few words.", BlockLabel.SHORT),
        (KEYWORDS, BlockLabel.BOILERPLATE),
        (f'<a href="/">{PROSE}</a>', BlockLabel.BOILERPLATE),
    ],
)
def test_first_pass_classifies_by_length_stop_words_and_link_density(html, label):
    assert [
        BlockRules().judge(block, in_article=False) for block in blocks_of(html)
    ] == [label]


def test_ambiguous_blocks_are_classified_by_neighbours():
    blocks = ["Sign in", NAV_LINKS_HTML, MEDIUM_PROSE, NAV_LINKS_HTML, "<h1>Flood</h1>"]
    blocks += [PROSE, "Why?", OTHER_PROSE, MEDIUM_PROSE, KEYWORDS]
    html = "".join(f"<div>{block}</div>" for block in [*blocks, "Top", NAV_LINKS_HTML])
    assert main_text(html) == f"Flood {PROSE} Why? {OTHER_PROSE} {MEDIUM_PROSE}"


def test_single_content_neighbour_suffices_only_in_same_container():
    body = f"<p>Short.</p><p>{PROSE}</p><p>{KEYWORDS}</p><p>End.</p>"
    html = f'<div class="a1"><p>{MEDIUM_PROSE}</p></div><div class="b2">{body}</div><p>© 2025</p>'
    assert main_text(html) == f"Short. {PROSE} {KEYWORDS} End."


@pytest.mark.parametrize(
    "opening",
    [
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "script",
        "style",
        "noscript",
        "div hidden",
    ]
    + [
        f'div class="{name}"'
        for name in ("ad", "cookie-notice", "userComments", "left sidebar")
    ]
    + ['section id="comments"', 'div role="navigation"', 'p style="display: none"'],
)
def test_removes_boilerplate_elements_containing_prose(opening):
    boilerplate = f"<{opening}>{OTHER_PROSE}</{opening.split()[0]}>"
    assert main_text(f"{boilerplate}<p>{PROSE}</p>{boilerplate}") == PROSE
    assert (
        main_text(f"<article><p>{PROSE}</p>{boilerplate}<p>End.</p></article>")
        == f"{PROSE} End."
    )


def test_preserves_article_title_short_lines_and_tables():
    html = f"""<title>Site</title><div class="has-sidebar"><article><header><h1>Flood</h1>By Me
        </header><p><b>Yes.<br>No.<p>{KEYWORDS}<table><tr><td>1<td>2</table>{NAV_LINKS_HTML}</article>
        <div>{OTHER_PROSE}</div>"""
    assert main_text(html) == f"Flood Yes. No. {KEYWORDS} 1 2"


def test_teaser_article_does_not_override_main_text():
    assert (
        main_text(f"<div>{PROSE}</div>{NAV_LINKS_HTML}<article>Read next</article>")
        == PROSE
    )


def test_handles_character_references_whitespace_and_inline_markup():
    html = '<script>s="</p>"</script><article> a&amp;amp;<i>b</i>c&nbsp;\n'
    html += "&#x1F600; 1 < 2<!-- x --><![y]>"
    assert main_text(f"{html} &#{'9' * 5000};") == "a&amp;bc 😀 1 < 2 �"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/!-[&#x=" ', "p", "li", "td", "svg", "<p>", "<svg>", "a b"]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "  " not in main_text("".join(fragments))


def test_extracts_untruncated_text_for_every_row(spark):
    long_html = f"<p>{PROSE}" * 5_000
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", PROSE),
        (3, "u", "<div>" * 20_000 + long_html),
    ]
    result = extract_main_text(frame(spark, [*pages, pages[0]], PAGE_SCHEMA))
    expected = [
        (None, PROSE),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, " ".join([PROSE] * 5_000)),
    ]
    assert collect_tuples(result, "page_id", "text") == expected
    assert extract_main_text(frame(spark, [], PAGE_SCHEMA)).isEmpty()
