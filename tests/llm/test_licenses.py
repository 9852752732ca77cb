"""Similar license notices, and notices with edits."""

from rentlake.llm.licenses import TEMPLATES, find_licenses


def licenses(spark, texts):
    found = find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    return [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))]


def test_similar_notices_are_told_apart(spark):
    filler = " ".join(f"word{i}" for i in range(30))
    assert licenses(spark, [f"{filler} {t} {filler}" for t in TEMPLATES.values()]) == [[name] for name in TEMPLATES]
    both = [TEMPLATES["GPL header"] + ". " + TEMPLATES["AGPL header"], TEMPLATES["AGPL header"] + ". " + TEMPLATES["GPL header"]]
    assert licenses(spark, both) == [["AGPL header", "GPL header"]] * 2


def test_edited_notices_are_found(spark):
    notice = [f"term{i}" for i in range(22)]
    texts = []
    for k in range(600):  # one end of the notice is cut and other words follow: 15 of 18 shingles stay
        texts.append(" ".join([f"a{k}x{i}" for i in range(9)] + notice[3:] + [f"b{k}x{i}" for i in range(9)]))
    assert find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), {"terms": " ".join(notice)}).count() == len(texts)
