"""Benchmark items that a text holds without their first or last letters."""
from kestrel.llm.decontamination import ItemSearch

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion"


def test_items_cut_at_the_ends_of_a_text_are_found():
    search = ItemSearch([(1, ITEM)])
    assert [m[:2] for m in search.matches(ITEM[1:] + " and more text")] == [(1, 1)]
    assert [m[:2] for m in search.matches(ITEM[3:])] == [(1, 3)]
    assert [m[:2] for m in search.matches("some text and " + ITEM[:-2])] == [(1, 2)]
