"""Answers to requests: title suggestions, reasons for recommendations and JSON answers."""

import json
import os
import re
import unicodedata

import pytest
from reelrank.plans import content


def form_of(title):
    text = re.sub(r"\s+", " ", unicodedata.normalize("NFC", title.lower())).strip(" ")
    return re.sub(r" \([0-9]{4}\)$", "", text)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(forms, catalog, k):
    titles = {}
    for movie_id, title in sorted(catalog):
        if title and form_of(title):
            titles.setdefault(form_of(title), (movie_id, title))
    return {f: [(i + 1, m, t, e) for i, (e, m, t) in enumerate(sorted((edits(f, o), *mt) for o, mt in titles.items())[:k])]
            for f in forms}


def rows_by(rows, key):
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r[key], []).append((r["rank"], r["movie_id"], r["title"], r["edits"]))
    return found


def test_only_missing_titles_get_suggestions(spark, sf0001):
    missing = {r.query_id for r in content.title_status(spark, sf0001).where("status != 'found'").collect()}
    asked = {r.query_id: form_of(r.title) for r in spark.read.parquet(f"{sf0001}/title_queries.parquet").collect()
             if r.query_id in missing and r.title and form_of(r.title)}
    movies = [tuple(r) for r in spark.read.parquet(f"{sf0001}/movie_content.parquet").select("movie_id", "original_title").collect()]
    best = expected(set(asked.values()), movies, 5)
    assert asked and rows_by(content.suggest_titles(spark, sf0001).collect(), "query_id") == {q: best[f] for q, f in asked.items()}
