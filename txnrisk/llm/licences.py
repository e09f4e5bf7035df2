"""Licence notices in texts, found sentence by sentence.

Each known licence sentence has an identifier. The sentences of a text are normalised and looked up, and
a licence is found where its rule, an ordered list of identifiers, matches the sequence found.
Sentences may be wrapped over lines, also in a source comment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How short notices begin, as in "this project is licensed under the terms of the", and how they may end.
LEAD = re.compile(
    r"(?:(?:this|the|these|all|our|it)\s(?:\w+\s){0,5}?(?:is|are)\s)?(?:(?:free|open|source|software|made)\s(?:and\s)?){0,4}"
    r"(?:licensed|licenced|released|distributed|available|published|provided|covered|shared)\sunder\s(?:the\sterms\s(?:and\sconditions\s)?of\s)?(?:(?:the|an?)\s)?"
)
TRAIL = re.compile(
    r"(?:\sthe\slicense)?(?:\s(?:and\s)?see\s(?:\w+\s){0,12}?(?:details|information|text|terms|file|licen[sc]e|copying|notice)(?:\s(?:md|txt|rst))?)?\Z"
)
# Words before the name of a licence in file headers and package data.
LABEL = re.compile(r"(?:spdx\slicense\sidentifier|(?:the\s)?licen[sc]e(?:\s(?:is|type|name|identifier))?)\s")


def _names() -> dict[str, tuple[str, ...]]:
    """Licences and the names that short notices give them, after `normalised`."""
    names = {
        "MIT": ("mit license", "mit", "mit expat license", "expat license"),
        "Apache-2.0": ("apache license version 2 0", "apache license version 2", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0", "apache 2 license"),
        "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause simplified license"),
        "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "revised bsd license", "bsd 3 clause new or revised license"),
        "BSD": ("bsd license", "bsd style license"),
        "ISC": ("isc license", "isc"),
        "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0", "mozilla public license v 2 0", "mpl 2 0", "mpl 2 0 license"),
        "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal", "cc0 1 0 license", "creative commons zero v1 0 universal license"),
    }
    words = {"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
    for code in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        for v, whole in (("4 0", " international"), ("3 0", " unported")):
            long = " ".join(words[c] for c in code.split())
            forms = [f"cc {code} {v}", *(f"creative commons {n} {v}{w}" for n in {long, long.replace("noncommercial", "non commercial")} for w in ("", whole))]
            names[f"CC-{code.replace(' ', '-').upper()}-{v.replace(' ', '.')}"] = tuple(f + end for f in forms for end in ("", " license"))
    for kind, short, versions in (("", "gpl", ("2", "3")), ("lesser ", "lgpl", ("2 1", "3")), ("affero ", "agpl", ("3",))):
        for v in versions:
            full, numbers = f"gnu {kind}general public license", [v] if " " in v else [v, f"{v} 0"]
            forms = [f"{n} {p}{x}" for n in (full, f"gnu {short}", short) for p in ("version ", "v", "v ", "") for x in numbers]
            forms += [f"{short}v{x}" for x in numbers] + [f"gnu {short}v{x}" for x in numbers]
            later = ("", " license", " only", " or later", " or any later version", " or at your option any later version")
            names[f"{short.upper()}-{v.replace(' ', '.') if ' ' in v else v + '.0'}"] = tuple(f + end for f in forms for end in later)
    return names


# Sentences of public licences and their headers, after `normalised`; * stands for up to 12 words.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights to use "
    "copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
    "is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advert": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "neither the name of * may be used to endorse or promote products derived from this software without specific prior "
    "written permission",
    "bsd-names-2": "the name of * may not be used to endorse or promote products derived from this software without specific prior "
    "written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-title": "apache license version 2 0 january 2004",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-title": "cc0 1 0 universal",
    "mpl-title": "mozilla public license version 2 0",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2-title": "gnu library general public license version 2 june 1991",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
}
# Licence and the sentences that make it, in order; the longest rule at a place wins.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names-2")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert")),
    ("Apache-2.0", ("apache-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("MPL-2.0", ("mpl-header",)),
    ("MPL-2.0", ("mpl-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("LGPL-2.0", ("lgpl2-title",)),
    ("LGPL-2.1", ("lgpl21-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
)
# What short notices, labels and headings call a licence.
NAMES = {form: licence for licence, forms in _names().items() for form in forms}
# The identifier of a sentence that only names a licence is that licence.
RULES += tuple((licence, (licence,)) for licence in _names()) + (("Apache-2.0", ("Apache-2.0", "apache-comply")),)
for _kind, _name, _versions in (("", "GPL", "2 3"), ("lesser ", "LGPL", "2.1 3"), ("library ", "LGPL", "2"), ("affero ", "AGPL", "3")):
    for _v in _versions.split():
        _terms, _number = f"you can redistribute it and or modify it under the terms of the gnu {_kind}general public license", _v.replace(".", " ")
        for _i, _rest in enumerate((
            f"as published by the free software foundation either version {_number} of the license or at your option any later version",
            f"as published by the free software foundation version {_number} of the license",
            f"version {_number} as published by the free software foundation",
        )):
            SENTENCES[f"{_kind}{_v}-header-{_i}"] = f"{_terms} {_rest}"
            RULES += ((f"{_name}-{_v if '.' in _v else _v + '.0'}", (f"{_kind}{_v}-header-{_i}",)),)
END = re.compile(r"(?<=[.!?:;])\s+|\n+")
WORD = re.compile(r"[^\W_]+")
ITEM = re.compile(r"\d\d?|[a-z]")


def normalised(sentence: str) -> str:
    return " ".join(WORD.findall(sentence.lower()))


class Rules:
    """Known sentences by their text, and rules as a tree of sentence identifiers."""

    def __init__(self, sentences: dict[str, str], rules: tuple, names: dict[str, str] = NAMES) -> None:
        known = {i: " ".join("*" if w == "*" else normalised(w) for w in text.split()) for i, text in sentences.items()}
        self.known = {" ".join(text.split()): i for i, text in known.items()}
        self.names, self.tree = names, {}
        for licence, ids in rules:
            at = self.tree
            for i in ids:
                at = at.setdefault(i, {})
            at[None] = licence
        # Sentences with a part that differs from text to text, such as the name of a company.
        gaps = (text.split(" * ") for text in self.known if " * " in text)
        self.gaps = [re.compile(rf"({a}\s)\w+(?:\s\w+){{0,11}}(\s{b})\Z") for a, b in gaps]
        self.longest = max((len(text.split()) for text in self.known), default=0) + 12
        # How sentences and headings begin, wherever they are wrapped.
        whole = "|".join(sorted({r"\s".join(text.split()[:3]) for text in self.known}))
        headings = "|".join(sorted({r"\s".join(name.split()[:2]) for name in names if "license" in name}))
        self.start = re.compile(rf"^(?:(?:{whole})\b|(?:the\s)?(?:{headings})\b|{LABEL.pattern}|{LEAD.pattern})", re.M)

    def identifiers(self, sentence: str) -> list[str]:
        """Identifiers of a normalised sentence: one if it is known, and one for each licence that it names."""
        for gap in self.gaps:
            sentence = gap.sub(r"\1*\2", sentence)
        if sentence in self.known:
            return [self.known[sentence]]
        if lead := LEAD.match(sentence) or LABEL.match(sentence):
            rest = sentence[lead.end() :]
            return self.named(rest) or self.named(rest[: TRAIL.search(rest).start()])
        heading = sentence.removeprefix("the ")
        return [self.names[heading]] if "license" in heading and heading in self.names else []

    def named(self, names: str) -> list[str]:
        """The licences in a list such as "either of a or b"; none if any part is unknown."""
        names = re.sub(r"\A(?:either|both|any)\s(?:of\s)?", "", names).removeprefix("the ").removesuffix(" at your option")
        for whole in (names, f"{names} license"):
            if whole in self.names:
                return [self.names[whole]]
        for joint in re.finditer(r"\s(?:or|and)\s", names):
            one = names[: joint.start()]
            if (first := self.names.get(one) or self.names.get(f"{one} license")) and (rest := self.named(names[joint.end() :])):
                return [first, *rest]
        return []

    def sentences(self, lines: list[str], at: int) -> Iterator[tuple[int, list[str]]]:
        """Ends and identifiers of the known sentences that begin with a line and may go on over more."""
        words: list[str] = []
        for end in range(at, len(lines)):
            words += lines[end].split()
            if len(words) > self.longest:
                break
            if found := self.identifiers(" ".join(words)):
                yield end + 1, found

    def notices(self, text: str | None) -> Iterator[tuple[str, int, int]]:
        """Licence, place of its first sentence and number of sentences, for each notice in a text.

        A line of a wrapped sentence counts as a sentence. Those of a notice must follow one another; only
        empty ones, and numbers of list items, may stand between them. Where several rules match,
        the one with most sentences wins, then the longest. Notices do not overlap, but a
        sentence that names several licences is a notice of each.
        """
        lines = [s for s in map(normalised, END.split(text or "")) if s]
        whole, done, line, counted = "\n".join(lines), 0, 0, 0
        for start in self.start.finditer(whole):
            line, counted = line + whole.count("\n", counted, start.start()), start.start()
            if line < done:
                continue
            fits, waiting = [], [(line, 0, self.tree)]
            while waiting:
                at, n, rules = waiting.pop()
                if n and at < len(lines) and ITEM.fullmatch(lines[at]):
                    at += 1
                for end, ids in self.sentences(lines, at):
                    if len(ids) > 1 and not n:
                        fits.append((1, end, ids))
                    elif below := rules.get(ids[0]) if len(ids) == 1 else None:
                        waiting.append((end, n + 1, below))
                        if None in below:
                            fits.append((n + 1, end, [below[None]]))
            if fits:
                _, done, found = max(fits)
                yield from ((licence, line, done - line) for licence in dict.fromkeys(found))


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """(doc_id, licence, at_sentence, n_sentences) of every licence notice in `docs` (doc_id, text, ...).

    Case, marks, line breaks and white space do not matter. Null and empty texts have no notices;
    rows that repeat a doc_id are reported for each row. A notice must begin and end with a sentence
    or line; a line that only names a licence, as a heading does, is a notice too. GPL versions are told
    apart, but not whether later versions are allowed. An empty table gives an empty result.
    """
    known = Rules(sentences, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d.as_py(), *f) for d, t in zip(batch["doc_id"], batch["text"]) for f in known.notices(t.as_py())]
            columns, kinds = zip(*rows) if rows else [()] * 4, (pa.int64(), pa.string(), pa.int32(), pa.int32())
            names = ["doc_id", "licence", "at_sentence", "n_sentences"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, licence string, at_sentence int, n_sentences int")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the whole `documents` table."""
    return find_licences(spark.read.parquet(f"{root}/documents.parquet"))
