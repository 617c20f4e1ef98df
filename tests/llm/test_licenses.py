import random

import pytest

from sparkprep.llm.licenses import TEMPLATES, Matcher, Template, license_notices, notice_words


def test_size_bounds_lose_no_run():
    rng = random.Random(1)
    for least in (0.5, 0.8, 1.0):
        matcher = Matcher(TEMPLATES, least)
        for _ in range(60):
            words = rng.choice(TEMPLATES)[1].split()[:25]
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = rng.choice(["", "license", "other", "MIT"])
            words = notice_words(" ".join(["some", "text", *words, "under", "the", "end"]))
            pairs = list(zip(words, words[1:]))
            for name, text in rng.sample(TEMPLATES, 15):
                template = Template.of(name, text, least)
                expected = 0
                for i in range(len(pairs)):
                    for j in range(i + 1, min(len(pairs), i + template.most) + 1):
                        own = set(pairs[i:j])
                        dice = 2 * len(own & template.pairs) / (len(own) + len(template.pairs))
                        if dice >= least and pairs[j - 1] in template.pairs and template.agrees(words[i:j + 2]):
                            expected = max(dice, expected)
                assert max((r[0] for r in matcher.runs(template, words, pairs)), default=0) == expected


def test_finds_notices_in_lines_and_paragraphs(spark):
    wrapped = dict((n, t) for n, t in TEMPLATES if n == "BSD")["BSD"].replace("forms, with", "forms,\nwith")
    rows = [(1, "Some text.\nreleased under the MIT license\nmore"), (2, "intro\n\n" + wrapped + "\n\nend"), (3, None), (4, ""),
            (5, "All rights reserved to nobody in this long sentence."), (6, "word " * 20000), (7, "ALL RIGHTS RESERVED.\n" * 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    assert {(r.doc_id, r.license, r.similarity) for r in license_notices(docs).collect()} == {
        (1, "MIT", 1.0), (2, "BSD", 1.0), (5, "all rights reserved", 1.0), (7, "all rights reserved", 1.0)}
    assert license_notices(docs.limit(0)).count() == 0


def test_finds_notices_inside_longer_text():
    matcher = Matcher(TEMPLATES, 0.8)
    words = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 100).split()
    comment = "/*\n" + "".join(f" * {' '.join(words[i:i + 9])}\n" for i in range(0, len(words), 9)) + " */\nint x;"
    assert matcher.notices(comment) == {"MIT": 1.0}
    assert matcher.notices("We thank all readers of this page. Released under the MIT License. See the site for more.") == {"MIT": 1.0}
    assert matcher.notices("My page (c) 2020 Someone. All rights reserved.") == {"all rights reserved": 1.0}


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License.", "GPL"),
    ("This file is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("Licensed under CC BY-NC-ND 4.0. No warranty.", "CC-BY-NC-ND-4.0"),
])
def test_versions_and_variants_are_told_apart(text, name):
    assert list(Matcher(TEMPLATES, 0.8).notices(f"Some words. {text} More words.")) == [name]


def test_each_template_names_its_own_licence():
    matcher = Matcher(TEMPLATES, 0.8)
    assert [(n, t) for n, t in TEMPLATES if matcher.notices(t) != {n: 1.0}] == []
