"""Full licence texts are known only by their whole wording."""

import re

import pytest

from churnscope.llm.license_scan import Template, scan_text
from churnscope.llm.license_texts import TEMPLATES

FULL_TEXTS = [name for name in TEMPLATES if len(TEMPLATES[name]) > 200]


def labels(text: str) -> list[str]:
    return scan_text(text.lower().encode())[2]


def written_out(name: str, holder: str = "Jane Roe, Inc.") -> tuple[list[str], set[int]]:
    """The words of a licence with a made-up holder, and the places of those that must not change."""
    words, must, depth = [], set(), 0
    for token in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", TEMPLATES[name]):
        if token in "[]":
            depth += 1 if token == "[" else -1
        elif token[0] == "{":
            words.append(holder)
        else:
            if not depth:
                must.add(len(words))
            words.append(token.split("|")[-1])
    return words, must


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_every_mandatory_word_counts(name):
    words, must = written_out(name)
    assert labels("Copyright 2020.\n" + ", ".join(words) + ".\nint main") == [name]
    for place in must:
        assert labels(" ".join([*words[:place], "unheard", *words[place + 1 :]])) == [], words[place]
        assert labels(" ".join(words[:place] + words[place + 1 :])) == [], words[place]


def test_an_added_condition_is_another_licence():
    text = " ".join(written_out("mit-text")[0])
    changed = text.replace("portions of the software", "portions of the software. The Software shall be used for Good, not Evil.")
    assert labels(text) == ["mit-text"] and changed != text and labels(changed) == []


def test_notices_name_one_version():
    assert labels("GNU General Public License version 3, which replaces version 2") == ["gpl-3.0"]
    assert labels("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.") == ["mpl-2.0"]


def test_markup():
    accepts = lambda template, text: Template(template).accepts_at(text.encode().split(), 0)
    assert accepts("a|b {2} c d", "b x c d") and accepts("a|b {2} c d", "a c d")
    assert not accepts("a|b {2} c d", "a c x c d") and not accepts("a|b {2} c d", "c c d")
