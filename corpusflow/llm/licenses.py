"""Licence notices in texts, found through a positional index of rare words.

Each notice template is indexed under its rarest words: those found in the fewest documents
of the corpus. A text looks up the indexed words that it holds. Every posting says where the
notice would have to start for that word to fit, and a start that most of a template's rare
words agree on, give or take a few inserted words, is a match once the template's mandatory
phrases stand there too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from corpusflow.llm.words import split_words
from corpusflow.session import table

#: Fixed phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The notice that the GNU licences share, with places for the kind of work, the licence and its version.
GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: How a licence's version is written after its name.
VERSION_FORMS = ("{}", "v{}", "v. {}", "Version {}")


def versions(notice: str, name: str, version: str) -> list[tuple[str, list[str]]]:
    """``notice`` with the licence ``name`` in each form of ``version``, which must stand there in a copy."""
    named = [f"{name} {form.format(version)}" for form in VERSION_FORMS]
    return [(notice.format(n), [n]) for n in named]


CC_NOTICE = "licensed under a Creative Commons {} International License"

#: The terms after "Attribution" in the names of Creative Commons licences, by label.
CC_TERMS = {
    "cc-by": "",
    "cc-by-nc": "-NonCommercial",
    "cc-by-sa": "-ShareAlike",
    "cc-by-nd": "-NoDerivatives",
    "cc-by-nc-sa": "-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "-NonCommercial-NoDerivatives",
}

EPL_NOTICE = "This program and the accompanying materials are made available under the terms of the {}"

#: Notice texts by label, each with the phrases that must stand in a copy of it.
NOTICES = {
    "gpl": [("licensed under the GNU General Public License", ["gnu general public license"])],
    "gpl-2": [
        ("licensed under the GNU General Public License, version 2", ["gnu general public license", "version 2"]),
        ("licensed under the GNU General Public License v2", ["gnu general public license v2"]),
        (GNU_NOTICE.format("program", "General", "2"), ["gnu general public license", "version 2"]),
    ],
    "gpl-3": [
        ("licensed under the GNU General Public License, version 3", ["gnu general public license", "version 3"]),
        ("licensed under the GNU General Public License v3", ["gnu general public license v3"]),
        (GNU_NOTICE.format("program", "General", "3"), ["gnu general public license", "version 3"]),
    ],
    "lgpl-2": [(GNU_NOTICE.format("library", "Lesser General", "2.1"), ["gnu lesser general public license", "version 2"])],
    "lgpl-3": [(GNU_NOTICE.format("library", "Lesser General", "3"), ["gnu lesser general public license", "version 3"])],
    "agpl-3": [(GNU_NOTICE.format("program", "Affero General", "3"), ["gnu affero general public license", "version 3"])],
    "epl-1": versions(EPL_NOTICE, "Eclipse Public License", "1.0"),
    "epl-2": versions(EPL_NOTICE, "Eclipse Public License", "2.0"),
    "boost": [("Distributed under the Boost Software License, Version 1.0", ["boost software license"])],
    "unlicense": [("This is free and unencumbered software released into the public domain", ["free and unencumbered software"])],
    "mit": [
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
            ["permission is hereby granted", "without restriction"],
        ),
    ],
    "bsd": [
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            ["redistribution and use", "source and binary forms"],
        ),
    ],
    "isc": [
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            ["with or without fee is hereby granted"],
        ),
    ],
    "mpl-1.1": versions("The contents of this file are subject to the {}", "Mozilla Public License", "1.1"),
    "mpl-2": versions("This Source Code Form is subject to the terms of the {}", "Mozilla Public License", "2.0"),
    "all-rights-reserved": [("All rights reserved", ["all rights reserved"])],
} | {
    label: [
        (CC_NOTICE.format(f"Attribution{terms} {version}"), [f"creative commons attribution{terms} {version}"])
        for version in ("4.0", "3.0", "2.5", "2.0", "License")
    ]
    for label, terms in CC_TERMS.items()
}

#: Rare words of each template that are indexed, words by which their places may be off, and
#: the share of them that must agree on a start.
RARE_WORDS = 8
SLACK = 4
MIN_SHARE = 0.7


class NoticeIndex:
    """Postings ``word -> (template, position)`` of each template's rarest words."""

    def __init__(self, document_counts: dict[bytes, int]) -> None:
        self.templates = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for label, notices in NOTICES.items():
            for text, phrases in notices:
                words = split_words(text)
                rare = sorted(set(words), key=lambda w: (document_counts.get(w, 0), w))[:RARE_WORDS]
                for word in rare:
                    self.postings[word] += [(len(self.templates), i) for i, w in enumerate(words) if w == word]
                needed = [b" " + b" ".join(split_words(p)) + b" " for p in phrases]
                self.templates.append((label, len(words), len(rare), needed))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The labels of the notices in a text, each with the largest share of rare words in place."""
        places: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.postings:
                for template, at in self.postings[word]:
                    places[template].append((i - at, word))
        found: dict[str, float] = {}
        for template, starts in places.items():
            label, length, n_rare, needed = self.templates[template]
            starts.sort()
            inside: Counter[bytes] = Counter()
            left = 0
            for start, word in starts:  # a window over the starts, SLACK words wide
                inside[word] += 1
                while starts[left][0] < start - SLACK:
                    inside[starts[left][1]] -= 1
                    inside += Counter()
                    left += 1
                share = len(inside) / n_rare
                if share >= MIN_SHARE and share > found.get(label, 0):
                    near = words[max(0, starts[left][0] - SLACK) : start + length + SLACK]
                    if all(p in b" " + b" ".join(near) + b" " for p in needed):
                        found[label] = share
        if found.keys() & {"gpl-2", "gpl-3"}:
            found.pop("gpl", None)  # the label of notices that name no version
        return found


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """``(first word, label)`` of each place where a licence phrase's words stand in a row."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        at = joined.find(b" " + phrase.encode() + b" ")
        while at >= 0:
            found.append((joined.count(b" ", 0, at), label))
            at = joined.find(b" " + phrase.encode() + b" ", at + 1)
    return found


def notice_word_counts(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notice templates stands, over all ``docs``."""
    vocabulary = {w for notices in NOTICES.values() for text, _ in notices for w in split_words(text)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(vocabulary.intersection(split_words(text)))
        yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})

    rows = docs.select("text").mapInPandas(counted, "word string, n long").groupBy("word").sum("n").collect()
    return {r[0].encode(): r[1] for r in rows}


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licences named in each row of ``docs`` (``doc_id, text``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the fixed phrases;
    ``labels`` adds the notices found through the index. ``score`` is 1 if a phrase stands in
    the text, else the largest share of a notice's rare words found in place, else 0. A null
    text counts as an empty one.
    """
    index = NoticeIndex(notice_word_counts(docs))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = split_words(text)
                places, notices = phrase_places(words), index.matches(words)
                starts = [p[0] for p in places]
                base = {p[1] for p in places}
                rows.append(
                    (
                        doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | notices.keys())),
                        1.0 if base else max(notices.values(), default=0.0),
                    )
                )
            out = pd.DataFrame(rows, columns=COLUMNS)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(table(spark, base, "documents"))
