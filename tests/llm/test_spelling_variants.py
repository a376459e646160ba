"""Spelling variants, against comparing all pairs of words. The misspellings are made up for the tests."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from etoile.llm import spelling_variants as sv
from etoile.llm.workspace import Workspace


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    found = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        found.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(found)


def test_variants_are_those_of_comparing_all_pairs(spark):
    words = ["believe"] * 2000 + ["beleive"] * 30 + ["beliefe"] * 200 + ["belief"] * 900 + ["beliefes"] * 20 + ["belieefes"] * 2
    words += ["sèparate", "séparate"] * 2 + ["separate"] * 20 + ["separat"] * 2 + ["separated"] * 20 + ["once upon"] + [None, "", "x" * 5000, "x" * 5000, "x" * 4999, "x" * 4999]
    stems = ["tion", "ment", "the", "er", "lich", "eux", "ré"]
    words += [a + b + c for a in stems for b in stems for c in stems for _ in range(2 + 19 * (a == b))]
    found = sv.spelling_variants(spark, spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, near int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == plain_variants(words)


def test_words_that_differ_at_several_places_are_not_compared_in_full(spark):
    words = ["formation" + a + b for a in "abcdefgh" for b in ("xyzuvw", "uvwxyz", "zyxwvu", "wzuyvx")]
    words += ["formationa" + "xyzuvq", "formationa" + "xyzuv"]
    work = Workspace(spark, "test-candidates")
    found = {frozenset(r) for r in sv.candidates(sv.index_words(work, spark.createDataFrame([(w,) for w in words], "word string"))).collect()}
    near = {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    assert near <= found
    assert len(found) < len(words) * (len(words) - 1) / 4


def test_no_words(spark):
    assert sv.spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0


letters = st.text("ab", min_size=7, max_size=19)


@settings(max_examples=2000, deadline=None)
@given(letters, st.data())
def test_words_one_edit_apart_share_an_index_entry(word, data):
    """Whatever is frequent, as long as all parts of a frequent sequence are."""
    corpus = data.draw(st.lists(letters, max_size=4))
    least = data.draw(st.integers(1, 3))
    counts = Counter(w[i:i + k] for w in [word, *corpus] for k in range(2, sv.LONGEST_SEQUENCE) for i in range(len(w) - k + 1))
    frequent = {part: n for part, n in counts.items() if n >= least}
    at = data.draw(st.integers(0, len(word)))
    replaced = word[:at] + "c" + word[at + 1:] if at < len(word) else word[:-1] + "c"
    for other in (replaced, word[:at] + "a" + word[at:], word[:at] + "c" + word[at:]):
        entries = set(sv._entries(word, frequent, len(word)))
        meets = set(sv._entries(other, frequent, len(word)))
        assert entries & meets
