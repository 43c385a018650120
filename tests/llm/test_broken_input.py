"""Texts and pages that once stopped an operator or gave a wrong result."""

from __future__ import annotations

import random
import time

import numpy as np

from limnos.llm import language, main_text, secrets

ARTICLE = "<article><p>The lake is clear, and its water is cold in every season.</p></article>"


def test_malformed_declarations_leave_the_page_readable():
    text = "The lake is clear, and its water is cold in every season."
    for broken in ("<![foo[x]]>", "<![if !IE]>", "<![CDATA[x]]>", "<!x>", "<!>", "</ >", "<?php x ?>", "<!doctype [<!y]>"):
        assert main_text.main_text(f"<body>{broken}{ARTICLE}</body>") == text, broken
    assert main_text.main_text(f"<body>{ARTICLE}<![ x") == text


def test_random_pages_never_raise():
    draw = random.Random(6)
    parts = ["<", ">", "!", "[", "]", "--", "/", "p", "div", "&#", ";", "&amp", "'", '"', "=", " ", "<![", "]]>", "<!--", "x", "<script>", "?"]
    for _ in range(3000):
        assert isinstance(main_text.main_text("".join(draw.choices(parts, k=draw.randrange(25)))), str)


def test_layout_names_hide_no_article():
    text = "The lake is clear, and its water is cold in every season."
    for page in (f'<body class="single no-sidebar">{ARTICLE}</body>', f'<body class="page sidebar">{ARTICLE}</body>',
                 f'<body><div class="layout with-sidebar">{ARTICLE}<div class="sidebar">More of our pages</div></div></body>'):
        assert main_text.main_text(page) == text


def test_number_signs_have_no_language():
    model = language.LanguageModel(["en", "fr"], {"the": [5, 0]}, {"t": [3, 3]})
    assert [found for found, _ in model.predict(["½ ²", "the", "x²"])] == ["und", "en", "en"]


def test_many_secrets_in_one_text_take_linear_time():
    # made up for this test
    text = " ".join(f"{k:032x}" for k in range(40_000))
    began = time.perf_counter()
    assert len(secrets.secret_spans(text, np.ones((128, 128)))) == 40_000
    assert time.perf_counter() - began < 5
