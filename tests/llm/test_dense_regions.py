"""Regions where very many documents resemble each other, most of them just not enough."""
import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import near_duplicates


def template_pages(seed, count):
    """Made-up pages of one template, each with some words replaced; a few share a replaced part."""
    rng = random.Random(seed)
    template, pages = [f"t{i}" for i in range(150)], []
    for n in range(count):
        words = list(template)
        for at in rng.sample(range(150), rng.choice([0, 1, 3, 5, 7, 9, 9, 9, 12])):
            words[at] = f"p{n}x{at}"
        if n % 10 == 9:  # a variant of an earlier page
            words = list(pages[rng.randrange(n)])
            for at in rng.sample(range(150), 4):
                words[at] = f"v{n}x{at}"
        pages.append(words)
    return pages


def plain_components(pages):
    sets = [{tuple(p[i:i + 5]) for i in range(len(p) - 4)} for p in pages]
    numbers = {}
    held = np.zeros((len(pages), 1 + max(numbers.setdefault(s, len(numbers)) for page in sets for s in page)), np.float32)
    for i, page in enumerate(sets):
        held[i, [numbers[s] for s in page]] = 1
    shared, size = held @ held.T, held.sum(axis=1)
    linked = 100 * shared >= 75 * (size[:, None] + size - shared)
    component = np.arange(len(pages))
    while True:
        lowest = np.where(linked, component, len(pages)).min(axis=1)
        if (lowest == component).all():
            return component.tolist()
        component = lowest


def test_every_link_of_a_dense_region_is_found(spark):
    pages = template_pages(1, 1500)
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(spark, docs).collect()}
    expected = plain_components(pages)
    assert len(set(expected)) > 50
    assert [found[i] for i in range(len(pages))] == expected


def test_comparisons_grow_with_the_pages(spark, monkeypatch):
    compared = []
    confirmed = near_duplicates._confirmed

    def counted(pairs, texts):
        compared[-1] += pairs.count()
        return confirmed(pairs, texts)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    for count in (500, 1000):
        compared.append(0)
        docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(template_pages(2, count))],
                                     "doc_id long, text string")
        assert near_duplicates.near_duplicates(spark, docs).select(F.count("*")).first()[0] == count
    assert compared[1] < 2.4 * compared[0] < 2.4 * 500 * 40
