"""Licence notices by name, and similarities against a plain calculation; the texts are made up for the test."""

import random
from collections import Counter
from math import log, sqrt

import pytest

from tessera.llm.licenses import TEMPLATES, Matcher, passages, terms

FILES = 1000
SEEN_IN = {"the": 900, "of": 850, "and": 800, "this": 400, "is": 700, "by": 300, "license": 60, "licensed": 50, "under": 90, "software": 40, "mit": 20}
MATCHER = Matcher(TEMPLATES, SEEN_IN, FILES)
GNU = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
BSD = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above notice.\n"


@pytest.mark.parametrize("name, notice", [(name, notice) for name, notices in TEMPLATES.items() for notice in notices])
def test_each_notice_names_its_licence(name, notice):
    assert MATCHER.best(f"first line\n// {notice}\nint x;") == (name, pytest.approx(1))


@pytest.mark.parametrize("text, name", [
    (GNU.format("General Public License", "2"), "GPL-2.0"),
    (GNU.format("General Public License", "3"), "GPL-3.0"),
    (GNU.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
    (GNU.format("Lesser General Public License", "3"), "LGPL-3.0"),
    (GNU.format("Affero General Public License", "3"), "AGPL-3.0"),
    (GNU.format("General Public License", "1"), None),
    (BSD, "BSD-2-Clause"),
    (BSD + "\n3. Neither the name of Example Ltd nor its staff may be used to endorse or\npromote products derived from this software.", "BSD-3-Clause"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-ND 4.0.", None),
    ("Licensed under the Apache License, Version 1.1.", None),
    (None, None), ("", None), ("\n \n*/\n", None),
])
def test_related_licences_are_told_apart(text, name):
    assert MATCHER.best(text)[0] == name


def test_similarities_equal_plain_ones():
    draw = random.Random(3)
    notices = [n for found in TEMPLATES.values() for n in found]
    idf = {w: log((1 + FILES) / (1 + SEEN_IN.get(w, 0))) + 1 for n in notices for w in terms(n)}

    def vector(text):
        return {w: n * idf.get(w, max(idf.values())) for w, n in Counter(terms(text)).items()}

    def cosine(a, b):
        return sum(x * b.get(w, 0) for w, x in a.items()) / sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    vocabulary = [*idf, *(f"other{i}" for i in range(20))]
    texts = ["\n".join(" ".join(draw.choices(vocabulary, k=draw.randrange(1, 12))) for _ in range(4)) for _ in range(50)]
    # A notice repeated ten times outweighs a dozen other words.
    texts.append("Licensed under the MIT License. " * 10 + " ".join(f"other{i}" for i in range(12)))
    for text in texts:
        plain = max(cosine(vector(p), vector(n)) for p in passages(text) for n in notices if terms(p))
        name, found = MATCHER.best(text)
        assert found == pytest.approx(plain) or name and found < plain
    assert MATCHER.best(texts[-1])[0] == "MIT"
