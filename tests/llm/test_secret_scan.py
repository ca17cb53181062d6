"""Secret scans against Python's regular expressions; all credentials are made up for this test."""

import re

from mixspark.llm.secret_scan import RULES, Rule, scan_versions

TEXTS = [
    None,
    "",
    "nothing here",
    "password = hunter2hunter2 and PASSWD: 'short' token=ab secret=token:abcdefgh",
    "é 😀 api_key=\"Zm9vYmFyMTIz\"\nAKIA" + "Q7" * 8 + " AKIAAKIA" + "Z" * 11,
    "0123456789abcdef" * 2 + "xdeadbeef" + "f" * 23 + " " + "a" * 24,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 18 + " xoxb-1234567890-ab",
    "token=abcdefg " * 3000,
]


def spans(text, rules=RULES):
    found = []
    for i, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.A):
            if len(m[rule.value]) >= rule.least:
                found.append((m.start(), i, m.end(), rule.name))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def result(df):
    return sorted(((r.path, r.text or "", [tuple(s) for s in r.spans]) for r in df.collect()), key=repr)


def test_spans_and_rescans(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    schema = "path string, text string, blob string, rule string, start long"
    table = lambda rows: spark.createDataFrame([(*r, "b", "r", 1) for r in rows], schema)
    first = [(f"f{i}", t) for i, t in enumerate(TEXTS)] + [("copy", TEXTS[3]), ("copy", TEXTS[3]), (None, TEXTS[4])]
    want = lambda rows, rules=RULES: sorted(((p, t or "", spans(t, rules)) for p, t in rows), key=repr)
    assert result(scan_versions(table(first), ledger)) == want(first)
    entries = spark.read.parquet(ledger)
    assert entries.count() == len({t or "" for t in TEXTS})

    again = scan_versions(table(first), ledger)
    assert result(again) == want(first)
    assert spark.read.parquet(ledger).count() == entries.count()

    second = [*first, ("new", "secret: brandnewvalue")]
    assert result(scan_versions(table(second), ledger, max_broadcast_rows=0)) == want(second)
    assert spark.read.parquet(ledger).count() == len({t or "" for _, t in second})

    stricter = (Rule("assign", RULES[0].pattern, 2, 12, version=2), *RULES[1:])
    assert result(scan_versions(table(second), ledger, stricter)) == want(second, stricter)
    newest = spark.read.parquet(ledger).where("array_contains(rules, 'assign@2')")
    assert newest.where("size(rules) > 1").count() == 0 and newest.count() == len({t or "" for _, t in second})


def test_no_versions(spark, tmp_path):
    assert scan_versions(spark.createDataFrame([], "text string"), str(tmp_path / "ledger")).count() == 0
