import hashlib
from collections import Counter, defaultdict

from corpus import SCHEMA, corpus

from lendwise.llm.exact_dedup import duplicate_groups


def test_groups_equal_those_of_a_dictionary(spark):
    rows = corpus()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: (i != keep, str(i)))):
            want[i, keep, len(ids), n == 0, digest] += 1
    for partitions in (1, 40):
        docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
        assert Counter(map(tuple, duplicate_groups(docs, fan_in=3).collect())) == want


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
