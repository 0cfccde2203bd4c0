"""Secret scans against Python's regular expressions; all credentials are made up here."""

from __future__ import annotations

import random
import re

from marketscope.llm import secrets
from marketscope.llm.secrets import RULES, Rule, find_secrets, read_ledger


def make_texts():
    rng = random.Random(8)
    tokens = ["password", "Token", "api-key", "apikey", "=", ": ", ' : "', "'", "AKIA", "ABCDEFGH12345678", "deadbeef0123",
              "456789abcdef", "\n", " ", "é", "😀", "ghp_" + "a1B2" * 9, "xoxb-1234567890-ab", "://", "user", ":", "@", "secret",
              "eyJabcdefghijk.eyJabcdefghijk.abcdefghijk", "-----BEGIN PRIVATE KEY-----\nabc\n-----END PRIVATE KEY-----"]
    texts = ["".join(rng.choice(tokens) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return texts + [None, "", "x " * 50_000 + "token=abcdef " * 3_000, *["secret=token:abcdefgh"] * 40]


def brute_force(text, rules=RULES):
    spans = []
    for place, rule in enumerate(rules):
        pattern = re.compile(rule.pattern, re.ASCII)
        spans += [(m.start(), place, m.end(), rule.kind) for m in pattern.finditer(text or "") if len(m[rule.group]) >= rule.least]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def spans_of(df):
    return {(r.path, r.version): [tuple(s) for s in r.spans] for r in df.collect()}


def test_spans_equal_brute_force_and_only_new_pairs_are_scanned(spark, tmp_path):
    texts = make_texts()
    rows = [(f"file{i % 50}", i, t, b"x", 1) for i, t in enumerate(texts)]
    versions = spark.createDataFrame(rows, "path string, version long, text string, blob binary, spans int").repartition(6)
    ledger, key = str(tmp_path / "ledger"), ["path", "version"]
    first, rest = versions.where("version < 100"), versions
    assert spans_of(find_secrets(first, ledger, key)) == {r[:2]: brute_force(r[2]) for r in rows if r[1] < 100}
    scanned = read_ledger(spark, ledger).count()
    assert spans_of(find_secrets(rest, ledger, key)) == {r[:2]: brute_force(r[2]) for r in rows}
    contents = {t or "" for t in texts}
    assert scanned == len({t or "" for t in texts[:100]}) and read_ledger(spark, ledger).count() == len(contents)

    # Nothing is new, then one rule is.
    find_secrets(rest, ledger, key)
    assert read_ledger(spark, ledger).count() == len(contents)
    changed = (*RULES[:2], Rule("hex", "[0-9a-f]+", 12), *RULES[3:])
    assert spans_of(find_secrets(rest, ledger, key, changed)) == {r[:2]: brute_force(r[2], changed) for r in rows}
    added = read_ledger(spark, ledger).where(f"rules = array('{changed[2].version}')")
    assert added.count() == len(contents)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    schema = "path string, version long, text string"
    twice = spark.createDataFrame([("a", 1, "token=abcdefg")] * 2 + [(None, None, "token=abcdefg")], schema)
    got = find_secrets(twice, str(tmp_path / "a"), ["path", "version"]).collect()
    assert [[tuple(s) for s in r.spans] for r in got] == [[("assign", 0, 13)]] * 3
    assert find_secrets(twice.limit(0), str(tmp_path / "b"), ["path", "version"]).count() == 0


def test_scan_runs_without_python_workers(spark, tmp_path):
    df = find_secrets(spark.createDataFrame([(1, "token=abcdefg")], "id long, text string").limit(1), str(tmp_path / "l"), ["id"])
    plan = df._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert secrets.RULES[0].version != secrets.RULES[0]._replace(least=7).version
