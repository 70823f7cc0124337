"""Removal of repeated passages from texts made up for the test, against brute force."""

import random

import pytest

from cohortkit.llm import repeats

SCHEMA = "doc_id long, text string, part string, place string"


def made_up_rows():
    """Invented texts with shared passages, copies, repeats within a text and odd rows."""
    rng = random.Random(11)
    names = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("ban", "dor", "fis", "é\x1c")]
    passage = [rng.choice(names) for _ in range(9)]
    rows = []
    for k in range(60):
        text = [rng.choice(names) for _ in range(rng.randint(0, 40))]
        if k % 3 == 0:
            place = rng.randint(0, len(text))
            text[place:place] = passage[:rng.randint(4, 9)]
        rows.append((k * 7 % 60, rng.choice([" ", "\n", " \t"]).join(text)))
    rows += [(100, rows[4][1]), (101, "ban " * 30), (102, " \n"), (103, ""), (104, None), (105, "Ban ban"),
             (106, " ".join(passage).upper()), rows[8], (None, rows[9][1]), (None, "tuban " * 3)]
    return rows


def expected(rows, width):
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        own = (text or "").encode().split()
        gone = set()
        for start in range(len(own) - width + 1):
            window = tuple(own[start:start + width])
            if window in seen:
                gone |= set(range(start, start + width))
            seen.add(window)
        intervals = [(k, next(j for j in range(k, len(own)) if j + 1 not in gone)) for k in sorted(gone)
                     if k - 1 not in gone]
        found.append((doc_id, len(own), b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), intervals))
    return sorted(found, key=str)


@pytest.mark.parametrize("part_bytes", [repeats.PART_BYTES, 500])
def test_removal_equals_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(5)
    found = [(r.doc_id, r.n_words, r.kept, [tuple(x) for x in r.removed])
             for r in repeats.remove_repeats(docs, 4).collect()]
    assert sorted(found, key=str) == expected(rows, 4)
    assert any(gaps for _, _, _, gaps in found)


def test_empty_and_short_tables(spark):
    docs = spark.createDataFrame([(1, None, "x", "x"), (2, "", "x", "x"), (3, "one two", "x", "x")], SCHEMA)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert {tuple(r) for r in repeats.remove_repeats(docs).select("doc_id", "n_words", "kept").collect()} == {
        (1, 0, ""), (2, 0, ""), (3, 2, "one two")}
