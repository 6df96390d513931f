import random

from silvertide.llm.licenses import PHRASES, FuzzySearch, Notice, scan_licenses
from tests.llm.conftest import ODD
from tests.llm.test_decontamination import words

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy"


def test_phrases_stand_where_a_word_search_finds_them(documents):
    texts = ODD + ["CC BY cc-by, by cc by", "GNU General Public License. All rights reserved; all rights reserved", "ccby acc by"]
    for text, row in zip(texts, scan_licenses(documents(texts)).orderBy("doc_id").collect()):
        own = words(text)
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(own))
                        if own[i:i + len(phrase.split())] == phrase.split())
        assert row.licenses.n_words == len(own)
        assert sorted((s["first"], s.label) for s in row.licenses.spans if s.phrase) == places


def test_notices_are_found_with_a_few_edits(documents):
    texts = [f"one two {NOTICE} of it", NOTICE.replace("hereby", "herby").replace("person", "persons"),
             NOTICE.replace("free of charge", "for a large fee"), f"{NOTICE} {NOTICE}", "released under the mitt licence"]
    rows = scan_licenses(documents(texts), phrases={}).orderBy("doc_id").collect()
    assert [[(s["first"], s.edits) for s in r.licenses.spans if s.label == "mit"] for r in rows] == [
        [(2, 0)], [(0, 2)], [], [(0, 0), (13, 0)], [(0, 2)]]


def test_fuzzy_search_equals_matching_everywhere(documents):
    import regex
    notice, body = Notice("x", "alpha beta gamma delta", 2), "alpa beta gama delta "
    texts = ["z " * i + body + "y " * i + body.replace("beta", "bet") for i in range(12)]
    for text, row in zip(texts, scan_licenses(documents(texts), phrases={}, notices=(notice,)).orderBy("doc_id").collect()):
        spaced = " " + " ".join(text.split()) + " "
        assert len(row.licenses.spans) == len(regex.findall("(?b)(?: alpha beta gamma delta ){e<=2}", spaced))


def distance(a, b):
    """Edits between two strings."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_an_edited_notice_is_found_before_a_better_one(documents):
    texts = ["released under the mit licence released under the mit license"]
    row = scan_licenses(documents(texts), phrases={}).first()
    assert [(s["first"], s.edits) for s in row.licenses.spans] == [(0, 1), (5, 0)]


def test_each_of_many_listed_notices_is_found():
    draw, wording = random.Random(6), "released under the mit license"
    search = FuzzySearch(Notice("mit", wording))
    for _ in range(150):
        text, expected = " ", []
        for _ in range(draw.randint(1, 8)):
            text += draw.choice(["", "", "and ", "some other words "])
            own = list(wording)
            for at in draw.sample(range(2, len(own) - 2), draw.randint(0, 3)):
                own[at] = draw.choice(["", "q", own[at] + "q"])  # made-up misspellings
            own = "".join(own)
            expected.append((len(text) - 1, len(text) + len(own) + 1, distance(own, wording)))
            text += own + " "
        found = list(search.find(text.encode()))
        assert len(found) == len(expected), text
        for (a, b, edits), (start, end, least) in zip(found, expected):
            assert edits <= least and abs(a - start) <= 3 and abs(b - end) <= 3, text
            assert distance(text[a:b], f" {wording} ") == edits
