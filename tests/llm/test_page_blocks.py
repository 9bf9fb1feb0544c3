"""Tests for HTML block extraction. All markup here, including the malformed markup, is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.main_text import PRIOR_CRF, extract_main_text
from tillroll.llm.page_blocks import extract_leaf_blocks

FRAGMENTS = """
    <article> </article> <main> <div> </div> <p> </p> <h1> <h2> </h2> <li> <td> <tr> <a> </a> <form> <nav> <br>
    <script> </script> <!-- --> < > </ /> = " ' & &# &#x ; 0 9 comments text. é 😀
""".split()


def extract_block_texts(html):
    return [block.text for block in extract_leaf_blocks(html)]


@pytest.mark.parametrize(
    ("digits", "expected"),
    [
        pytest.param("1" * 5000, "\N{REPLACEMENT CHARACTER}", id="beyond Unicode"),
        pytest.param("0" * 5000, "\N{REPLACEMENT CHARACTER}", id="zero"),
        pytest.param("0" * 5000 + "128512", "😀", id="padded"),
    ],
)
def test_decodes_numeric_character_references_of_any_length(digits, expected):
    assert extract_block_texts(f"<p>a &#{digits}; b &#{digits} c") == [
        f"a {expected} b {expected} c"
    ]


@pytest.mark.parametrize(
    "style",
    ["display:none", "color: red; DISPLAY :\n NONE !important", "visibility: hidden"],
)
def test_skips_content_hidden_by_inline_style(style):
    assert extract_block_texts(
        f'<p>Shown.</p><div style="{style}"><p>Hidden.</p></div>'
    ) == ["Shown."]


@pytest.mark.parametrize(
    "style", ["overflow: hidden", "backface-visibility: hidden", "--menu-display: none"]
)
def test_unrelated_styles_do_not_hide_content(style):
    assert extract_block_texts(f'<p style="{style}">Shown.</p>') == ["Shown."]


def test_skips_fallback_content():
    assert extract_block_texts(
        "<p>Shown.</p><noframes><p>No frames.</p></noframes><noembed>No plug-in.</noembed>"
    ) == ["Shown."]


def test_inline_elements_do_not_split_words():
    html = "<p>The <acronym>UN</acronym>'s <label>sum</label>: <output>7</output>."
    assert extract_block_texts(html) == ["The UN's sum: 7."]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " ", "\n", '<div class="sidebar">']), max_size=40
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text(PRIOR_CRF, "".join(fragments))
    assert text == " ".join(text.split())
