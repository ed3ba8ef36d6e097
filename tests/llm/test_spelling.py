from lendwise.llm.spelling import spelling_variants, text_words


def grouped(spark, counts, **settings):
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    return {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string"), **settings).collect()}


def test_edits_of_each_kind_and_chains(spark):
    counts = {"library": 400, "librarry": 30, "liibrarry": 2, "librari": 3, "librar": 9, "ilbrary": 2, "libraryy": 41, "borrower": 5, "horrower": 4}
    assert grouped(spark, counts) == {
        "library": (None, "library", 400, 3, None),
        "librarry": ("library", "library", 30, 3, 400),
        "liibrarry": ("librarry", "library", 2, 1, 30),
        "librari": ("library", "library", 3, 1, 400),
        "ilbrary": (None, "ilbrary", 2, 0, None),  # two letters changed places
        "libraryy": (None, "libraryy", 41, 2, None),  # librarry has another seventh letter
        "borrower": (None, "borrower", 5, 1, None),
        "horrower": (None, "horrower", 4, 1, None)}


def test_repeated_letters_count_once_and_ties_go_by_code_point(spark):
    counts = {"aaaaaaaa": 20, "aaaaaaa": 2, "aaaaaab": 20, "aaaaaaé": 20}
    got = grouped(spark, counts)
    assert got["aaaaaaa"] == ("aaaaaaaa", "aaaaaaaa", 2, 3, 20)
    assert got["aaaaaaaa"][3] == 1 and got["aaaaaab"][3] == 2


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-Überall, LIBRARY2library\nmembers'"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(r.word for r in text_words(docs).collect()) == ["library", "library", "members", "Überall"]
    assert spelling_variants(text_words(docs.limit(0))).count() == 0
