"""Finding licence texts by canonical digests.

Texts and known licences are brought to one form: lower case, without copyright lines and punctuation,
with one spelling of equivalent words and single spaces. A hash join of SHA-256 digests then finds
documents, or lines of them, that are a known licence as a whole. All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names under which notices refer to a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
#: Openings of one-line notices; each is used with and without "the" before the name.
OPENINGS = [
    f"{subject}{verb} under"
    for subject in ("", "this work is ", "this document is ", "this file is ", "this software is ")
    for verb in ("licensed", "released", "distributed", "available")
]
#: Whole licence texts that are short; ``license_texts`` holds the others, one file per licence.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
}
#: Pairs of equivalent spellings: the first becomes the second.
SPELLINGS = {"licence": "license", "noncommercial": "non commercial", "favour": "favor", "organisation": "organization", "&": " and "}
#: Lines that state a copyright: with a sign, a year or a holder's name. Sentences of a licence can be wrapped so
#: that a line begins with "copyright notice" or "(c) You must"; those stay.
COPYRIGHT_LINE = (
    r"(?m)^[^\pL\n]*(?:"
    r"(?i:copyright)[ \t]*(?:(?i:\(c\))|©|[\[<{]?(?:\d{4}|(?i:yyyy|year)\b))"
    r"|Copyright[ \t]+(?:by[ \t]+)?(?!(?:Notice|Holder|Owner|Licen[sc]e|Law|Act|Statement|And|Or)s?\b)\p{Lu}"
    r"|(?i:\(c\))[ \t]*\d{4}|©|(?i:all rights reserved)[ \t.]*\r?$"
    r")[^\n]*$"
)
#: What a licence file can have as its title, besides the names above.
TITLES = {
    "MIT": ["MIT License (MIT)", "MIT License (Expat)", "Expat License", "MIT"],
    "ISC": ["ISC License (ISC)", "ISC License (ISCL)", "Internet Systems Consortium License", "ISC"],
}


def canonical(text: Column) -> Column:
    """One form for equivalent texts; line ends stay, so that lines can be compared too."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(text, r"[^\pL\pN\n]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def whole_texts() -> dict[str, str]:
    """The built-in whole texts by licence."""
    folder = files(__package__) / "license_texts"
    stored = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    return TEXTS | stored


def _variants(text: str) -> set[str]:
    """A text as it stands, without the advice after its terms, and with list marks instead of clause numbers."""
    end = "END OF TERMS AND CONDITIONS"
    terms = text.partition(end)[0]
    return {text, terms, terms + end if end in text else text, re.sub(r"(?m)^\s*\d\. (?=Redistributions|Neither)", "* ", text)}


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the built-in licence texts, with and without a title, and one-line notices."""
    notices = [
        (license_id, f"{opening} {article}{name}")
        for license_id, names in NAMES.items()
        for name in names
        for opening in OPENINGS
        for article in ("", "the ")
    ]
    texts = []
    for license_id, text in whole_texts().items():
        names = [*NAMES[license_id], *TITLES.get(license_id, [])]
        titles = ["", *names, *[f"The {name}" for name in names]]
        texts += [(license_id, titles, variant) for variant in _variants(text)]
    titled = spark.createDataFrame(texts, "license_id string, titles array<string>, text string")
    titled = titled.select("license_id", F.explode("titles").alias("title"), "text")
    titled = titled.select("license_id", F.concat_ws("\n", "title", "text").alias("text"))
    return titled.unionByName(spark.createDataFrame(notices, "license_id string, text string"))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are, or hold as a line, a known licence.

    Returns one row per document id and licence: ``doc_id``, ``license_id``, ``whole_text`` (the entire
    text is the licence) and ``matches``. Null and blank texts match nothing; rows that repeat an id are
    counted together. ``known`` is joined by digest, so it may be of any size.
    """
    digests = known.select("license_id", _digest(canonical(F.col("text"))).alias("digest")).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), canonical(F.col(text_col)).alias("text"))
    whole = F.array(F.struct(F.lit(True).alias("whole_text"), F.col("text").alias("part")))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole_text"), line.alias("part")))
    units = texts.select("doc_id", F.explode(F.when(F.contains("text", F.lit("\n")), F.concat(whole, lines)).otherwise(whole)).alias("unit"))
    units = units.filter(F.length(F.trim("unit.part")) > 0)
    return (
        units.select("doc_id", "unit.whole_text", _digest(F.col("unit.part")).alias("digest"))
        .join(digests, "digest")
        .groupBy("doc_id", "license_id")
        .agg(F.max("whole_text").alias("whole_text"), F.count(F.lit(1)).alias("matches"))
    )
