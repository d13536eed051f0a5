from __future__ import annotations

import random
import re

from tripflow.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(counts):
    """All pairs, for comparison."""
    found = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        lead = near and -near[0][0] >= 5 * n
        found[word] = (near[0][1] if lead else None, n, len(near), -near[0][0] if lead else None)
    return found


def test_variants_match_all_pairs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdéÀß", k=rng.randrange(6, 9))) for _ in range(150)]
    counts = {w: 5 ** rng.randrange(1, 6) for w in words}
    for word in words * 3:  # made-up misspellings, and misspellings of these
        at = rng.randrange(len(word))
        wrong = rng.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "x" + word[at + 1 :]])
        if len(wrong) >= 6:
            counts.setdefault(wrong, rng.randrange(5, 60))
            words.append(wrong)
    counts["a" * 3_000], counts["a" * 3_001] = 100, 5
    rows = spelling_variants.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in [*counts.items(), ("short", 9), (None, 9)]], "word string, n long, form string")).collect()
    expected = plain_variants(counts)
    assert len(rows) == len(expected) and {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == expected
    for r in rows:
        last = r.word
        while expected[last][0]:
            last = expected[last][0]
        assert r.root == last


def test_words_are_runs_of_letters(spark):
    texts = ["Straße STRASSE strasse", None, "", "1x2 ÀÉÎ-éèàùûü don't Wörter_Wörter", "KKlmnopq"] * 5
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    plain = {}
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            plain[word] = plain.get(word, 0) + (len(word) >= 6)
    found = {r.word: r.n for r in spelling_variants.word_counts(spelling_variants.letter_runs(docs)).collect()}
    assert found == {w: n for w, n in plain.items() if n >= 5}
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(spelling_variants.letter_runs(docs.limit(0)))).count() == 0
