"""License scan against a plain search of all windows."""

import random

from auditlens.llm.licenses import NOTICES, ScanSettings, find_notices, notice_table

LONG = "this invented notice has quite a few words so that one may change and the rest still tells what it was meant to be"


def scan(spark, texts, notices, **settings):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, notice string")
    rows = find_notices(docs, notice_table(spark, notices), settings=ScanSettings(**settings)).collect()
    return {(row.doc_id, row.notice): round(row.share, 3) for row in rows}


def test_notices_are_found(spark):
    draw = random.Random(3)

    def around(text):
        filler = draw.choices("lorem ipsum dolor sit amet license the under".split(), k=300)
        at = draw.randrange(300)
        return " ".join(filler[:at]) + "\n" + text + ". " + " ".join(filler[at:])

    texts, expected = [None, "", "MIT License", "Released under the  MIT-license!"], {(3, "MIT notice"): 1.0}
    for name, notice in NOTICES.items():
        expected[len(texts), name] = 1.0
        texts.append(around(notice.upper()))
    assert scan(spark, texts, NOTICES) == expected


def test_changed_words(spark):
    words = LONG.split()
    texts = [" ".join(words[1:]), " ".join([*words[:-1], "seen"]), " ".join([*words[:9], "XX", *words[10:]]), " ".join(words[:12])]
    shingles = len(words) - 4
    found = scan(spark, texts, {"long": LONG, "short": "too short", "same": LONG})
    expected = {0: (shingles - 1) / shingles, 1: (shingles - 1) / shingles}
    assert found == {(k, name): round(share, 3) for k, share in expected.items() for name in ("long", "same")}
    assert scan(spark, texts, {"long": LONG, "same": LONG}, block=1) == found
    assert scan(spark, [], {"long": LONG}) == {} and scan(spark, texts, {"short": "too short"}) == {}


def test_notices_shorter_than_a_shingle(spark):
    texts = ["(c) Example. All rights\nRESERVED.", "all rights are reserved", "rights reserved", "All rights reserved", "unlicensed"]
    notices = {"three": "All rights reserved", "two": "Rights reserved.", "one": "Unlicensed", "none": "...", "null": None, "long": LONG}
    expected = {(0, "three"), (3, "three"), (0, "two"), (2, "two"), (3, "two"), (4, "one")}
    assert scan(spark, texts, notices) == dict.fromkeys(expected, 1.0) == scan(spark, texts, notices, block=1)
    assert scan(spark, texts, NOTICES) == {(0, "All rights reserved"): 1.0, (3, "All rights reserved"): 1.0}


def test_no_python_in_the_plan(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "'Released under the MIT License.' AS text")
    plan = find_notices(docs, notice_table(spark, NOTICES))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
