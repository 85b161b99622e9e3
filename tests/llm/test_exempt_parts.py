"""Exempt words and addresses hide nothing that stands beside them.  All keys are made up."""
import pytest

from kestrel.llm.decontamination import ItemSearch
from kestrel.llm.secrets import secret_spans

KEY = "7f9Kq2LmZx81vBnT4wEr0aSd"


@pytest.mark.parametrize("before,after", [
    ("", ""), ("path/example/", ""), ("", "0123456789"), ("placeholder/", "/integrity"), ("see https://a.example/b ", ""),
    ("https://a.example/b?key=", ""), ("sha256-9Zq1 ", ""), ("www.a.example#", "")])
def test_keys_beside_exempt_parts_are_found(before, after):
    spans = secret_spans(before + KEY + after)
    assert [kind for _, _, kind in spans] == ["entropy"]
    start, end, _ = spans[0]
    assert KEY in (before + KEY + after)[start:end] and end - start < len(KEY) + 14


@pytest.mark.parametrize("text", [
    f"sha256-{KEY}=", f"https://a.example/files/{KEY}/x", f"(www.a.example/{KEY})", "1234567890" * 2,
    "3f2b8a10-9c4d-4e5f-8a7b-1c2d3e4f5a6b", "0123456789abcdefghijk"])
def test_public_strings_are_left_alone(text):
    assert secret_spans(text) == []


def test_short_items_match_whole_words_only():
    search = ItemSearch([(1, "Yes"), (2, "a b"), (3, "the quick brown fox jumps over it")])
    found = {text: [m[0] for m in search.matches(text)] for text in
             ("eyes", "yesterday", "my eyes say yes!", "yes", "ha bc", "eyes, a  b", "xthe quick brown fox jumps over itx")}
    assert found == {"eyes": [], "yesterday": [], "my eyes say yes!": [1], "yes": [1], "ha bc": [], "eyes, a  b": [2],
                     "xthe quick brown fox jumps over itx": [3]}
