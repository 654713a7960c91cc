"""Source comparison, against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eddy.llm import source_divergence as module
from eddy.llm.source_divergence import sort_pointers, source_divergence, word_pointers

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
COLUMNS = "text string, lang string, source string"


def plain_divergence(rows: list, least_docs: int, added: int, top: int) -> set:
    groups, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        groups[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    kept = {lang: [w for w, n in found.items() if n >= least_docs] for lang, found in in_docs.items()}

    def shares(counts: Counter, lang: str) -> dict:
        total = sum(counts[w] for w in kept[lang])
        return {w: 1 + 10**9 * (counts[w] + added) // (total + added * len(kept[lang])) for w in kept[lang]}

    own = {g: shares(counts, g[0]) for g, counts in groups.items()}
    of_lang = {lang: shares(sum((c for g, c in groups.items() if g[0] == lang), Counter()), lang) for lang in kept}
    out = set()
    for (lang, source), p in own.items():
        pair = [(sum(abs(p[w] - q[w]) for w in p), other) for (x, other), q in own.items() if x == lang and other != source]
        term = [(p[w] - of_lang[lang][w], w) for w in p if groups[lang, source][w] and p[w] > of_lang[lang][w]]
        for part, found, most in (("pair", pair, None), ("term", term, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize("cells", [8, 1 << 22])
def test_equals_plain_version(spark, scratch, monkeypatch, cells):
    monkeypatch.setattr(module, "CELLS", cells)
    # Made-up texts: very long words that part late, touching texts, null and empty cells, repeated rows.
    rare = ["Größe größe GRÖSSE", "q" * 90 + " " + "q" * 91, "q" * 90, "abcdefgh abcdefghi abcdefgh", "one", "two", None, "", "12 34", "日本 語"]
    rows = [(f"{rare[i % 10] or ''} the {'a' * (i % 5)} w{i % 4}x", ("en", "de", None, "")[i % 7 % 4], (None, "s1", "s2", "")[i % 4]) for i in range(200)]
    rows += [(None, "fr", "s1"), ("once", "fr", "s2"), (None, None, None), *rows[:9]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], f"{COLUMNS}, value string").repartition(3)
    got = source_divergence(docs, scratch, least_docs=6, added=5, top=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergence(rows, 6, 5, 4)


def test_empty_table(spark, scratch):
    assert source_divergence(spark.createDataFrame([], COLUMNS), scratch).count() == 0


def test_words_are_sorted_by_their_bytes():
    texts = [b"b a", b"ab", b"c" * 70 + b"1" + b"c" * 71, b"c" * 70, b"abcdefgh", b"abcdefghabcdefgh abcdefgh", b""]
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends = word_pointers(data, np.cumsum([0, *map(len, texts)]))
    order, first = sort_pointers(data, starts, ends)
    words = [data[starts[i]:ends[i]].tobytes() for i in order]
    assert words == sorted(w for t in texts for w in re.findall(b"[a-z]+", t))
    assert first.tolist() == [i == 0 or words[i] != words[i - 1] for i in range(len(words))]
