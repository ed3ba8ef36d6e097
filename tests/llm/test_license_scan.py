import re

from corpus import SCHEMA, corpus

from lendwise.llm.license_scan import PHRASES, scan_licenses

TEXTS = {
    0: None,
    1: "",
    2: "Released under the MIT License. Released under the mit-license",
    3: "Apache License, Version 2.0 and CC BY-NC 4",
    4: "the license under mit",
    5: "licensed under GNU General Public License, version 3",
    6: "cc by" + " and nc" * 5000,
    7: "undér the mit license",
    8: "mit " * 3000 + "under the mit license",
    9: "cc by nc cc by nc",
}


def test_labels(spark):
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")).collect()}
    assert [got[k].base_labels for k in TEXTS] == ["", "", "mit", "apache-2,cc-by-nc", "", "", "", "", "mit", "cc-by-nc"]
    assert [got[k].labels for k in (4, 5, 6, 7)] == ["mit", "gpl-3", "", ""]
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (2, 1, 6)
    assert (got[9].n_base, got[9].last_word, got[9].score) == (2, 3, 1.0)
    assert (got[1].n_words, got[1].first_word, got[1].score) == (0, None, 0.0)


def test_phrases_are_found_wherever_they_stand(spark):
    rows = [r.asDict() | {"text": (r.text or "").replace("w1", " Under the MIT\nlicense").replace("w2", "CC-BY-NC")} for r in corpus()]
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    want = []
    for r in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = [k for p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        want.append((r["doc_id"], len(words), len(at), min(at, default=None), max(at, default=None)))
    assert sorted((tuple(r)[:5] for r in scan_licenses(docs).collect()), key=str) == sorted(want, key=str)
    assert scan_licenses(docs.limit(0)).count() == 0
