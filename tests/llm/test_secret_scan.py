"""Secrets by their form against a plain scan, and random strings against known harmless ones."""

import hashlib
import os
import random
import re
import string
import uuid

from attrition.llm.secret_scan import VOCABULARY_FILE, document_secrets, find_secrets

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def random_key(draw, size):
    """A made-up key for the tests."""
    return "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(size))


def by_form(text):
    """Another way to the same spans: every run of key characters is looked at by hand."""
    found = []
    at = 0
    opening = re.compile(r"(?:password|passwd|secret|token|apikey|api_key)[\"']?[ ]*[:=][ ]*[\"']?", re.I | re.A)
    while match := opening.search(text, at):
        end = match.end()
        while end < len(text) and text[end] in string.ascii_letters + string.digits + "+/_.=-":
            end += 1
        if end == match.end():
            at = match.start() + 1
            continue
        if end - match.end() >= 6:
            found.append((match.start(), 0, end))
        at = end
    for order, letters, start, size in ((1, string.ascii_uppercase + string.digits, "AKIA", 20), (2, "0123456789abcdef", "", 24)):
        at = 0
        while at < len(text):
            if text.startswith(start, at) and text[at] in letters:
                end = at
                while end < len(text) and text[end] in letters:
                    end += 1
                if end - at >= size:
                    found.append((at, order, end))
                at = end
            else:
                at += 1
    return [(("assign", "access", "hex")[order], a, b) for a, order, b in sorted(found)]


def test_forms_equal_a_plain_scan(spark):
    """Made-up texts around made-up secrets, some too short, some touching, some behind non-ASCII letters."""
    draw = random.Random(3)
    parts = ["token = ", "PassWord:'", "secret", "=", "api_key=\"", "apikey : ", "AKIA", "AKIAAKIA", "toKen:", "abc", "deadbeef" * 3,
             "é", "🙂", "\n", "  ", "...", "x=", "paſſword=abcdefgh", "0" * 30, random_key(draw, 12).upper(), "F00D"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 30))) for _ in range(400)]
    rows = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"), PATH).collect()
    for row in rows:
        assert [tuple(s) for s in row.secrets if s.kind != "random"] == by_form(row.text)


def test_random_strings_are_found_and_harmless_ones_left(spark):
    draw = random.Random(4)
    keys = [random_key(draw, 32) for _ in range(200)]
    harmless = [hashlib.sha256(k.encode()).hexdigest().upper() for k in keys] + [str(uuid.UUID(int=draw.getrandbits(128))).upper() for _ in keys]
    harmless += ["2024-05-06/2024-06-07", "internationalization_of_applications", "src/main/resources/configuration/settings",
                 "Donaudampfschifffahrtsgesellschaft", "https://example.org/articles/network-administration"]
    texts = [f"Set it to {k} here." for k in keys] + [f"See {h}." for h in harmless]
    rows = find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), PATH).collect()
    found = {r.i for r in rows if any(s.kind == "random" and r.text[s.start : s.end] == keys[r.i] for s in r.secrets)}
    assert len(found) >= 0.98 * len(keys)
    assert not [r.text for r in rows if r.i >= len(keys) and r.secrets]


def test_odd_tables(spark):
    """Null, empty, repeated and very long texts, and a column that has the result's name."""
    long = "word " * 400_000 + "token=abcdef" + "1" * 100
    rows = [(1, None, 1), (2, "", 1), (3, long, 1), (3, long, 1)]
    df = spark.createDataFrame(rows, "id int, text string, secrets int")
    result = find_secrets(df, PATH)
    assert result.columns == df.columns
    found = {r.id: [tuple(s) for s in r.secrets] for r in result.collect()}
    assert found[1] == found[2] == []
    assert ("assign", 2_000_000, len(long)) in found[3]
    assert find_secrets(df.limit(0), PATH).count() == 0


def test_document_table(spark, scratch_dir):
    """Made-up credentials in stored documents."""
    texts = {1: "token = \"abcdef\" AKIA" + "A" * 16, 2: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in document_secrets(spark, scratch_dir).collect()}
    spans = "assign:0:15,access:17:37"
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[1].spans) == (1, 1, 0, spans)
    assert rows[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
