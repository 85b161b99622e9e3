"""Secrets that stand together in one unbroken string.  All credentials are made up for the test."""
from kestrel.llm.secrets import redacted, secret_spans


def test_a_key_joined_to_its_id_is_removed():
    name, key = "AKIA" + "Q7" * 8, "7f9Kq2LmZx81vBnT4wEr0aSd5tGy3hUj"
    for text in (f"use {name}/{key} now", f"use {key}/{name} now", f"use {key}/{name}/{key} now"):
        spans = secret_spans(text)
        assert [k for *_, k in spans].count("access") == 1
        clean = redacted(text, spans)
        assert not any(key[i:i + 4] in clean for i in range(len(key) - 3)) and name not in clean
        assert clean.startswith("use [") and clean.endswith("] now")
