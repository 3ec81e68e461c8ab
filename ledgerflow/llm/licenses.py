"""Licence scan: look up canonical digests of whole texts in a table of known licences.

The known texts are the full texts and standard notices in the folder ``license_texts``, and the
usual sentences that name a licence. A text's canonical form has lower case, one spelling of
equivalent words, no copyright lines, holders' names, publisher's addresses or punctuation. A document is looked up whole, and each of its lines as a text of its own, since
licence notices mostly stand on one line. Null and empty texts match nothing; repeated rows are
reported for each row; a line that occurs twice in a document is reported twice.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same, as used in canonical texts.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "favour": "favor",
    "honour": "honor",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "https": "http",
    "v": "version",
}

# Lines that name the holder, such as "Copyright (c) 2020 A. Person" or "All rights reserved."
COPYRIGHT_LINE = r"(?im)^[^\p{Alnum}\n]*(copyright\s*(\(c\)|©|\d{4}|[\[{<](yyyy|year)[\]}>])|\(c\)\s*\d{4}|©|all rights reserved)[^\n]*$"

# The holder whom BSD licences name, and the addresses that older GNU texts were printed with.
HOLDER = r" neither the names? of ([^ ]+ ){1,12}?nor the names of "
ADDRESS = r" (51 franklin st(reet)? fifth floor boston ma 02110 1301|59 temple place suite 330 boston ma 02111 1307|675 mass ave cambridge ma 02139) usa "

# How sentences that name a licence begin and end.
NOTICE_START = (
    r"^ ((this|the) (work|project|software|program|library|package|module|repository|code|source code|file|text|article|document|content|dataset) is )?"
    r"(licensed|released|distributed) under (the terms of )?(the |an? )?"
)
NOTICE_END = r" (please )?see (the )?license ((license|md|txt|file) )*(for (more )?(details|information) )?$"

# Every text in KNOWN_TEXTS has one of these in its canonical form; other texts then need no digest.
ANCHORS = ["licens", "licenc", "permission", "redistribution", "domain", "released", "distributed"]

def _versions(name: str, *numbers: str) -> list[str]:
    return [f"{name}{between}{n}" for n in numbers for between in (" version ", " v", " ")]


def _gnu(name: str, short: str, *numbers: str) -> list[str]:
    """Usual names of one version of a GNU licence."""
    full = [n for base in (f"GNU {name}", name, f"GNU {short}") for n in _versions(base, *numbers)]
    return full + [f"{short}{between}{n}{end}" for n in numbers for between in ("v", " v", " ", " version ") for end in ("", " license")]


def _cc(code: str, title: str) -> list[str]:
    short = [f"CC {code} 4.0", f"Creative Commons {code} 4.0"]
    long = [f"Creative Commons {title} 4.0", f"Creative Commons {title} 4.0 International"]
    return [n + end for n in short + long for end in ("", " license", " International license")]


# By SPDX identifier, the names that sentences call a licence by.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "ISC License (ISC)", "ISC"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License", "0BSD"],
    "Apache-2.0": [*_versions("Apache License", "2.0", "2"), *_versions("Apache Software License", "2.0"), "Apache 2.0 License", "Apache 2.0", "Apache 2 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause", "New BSD License", "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "GPL-2.0-only": _gnu("General Public License", "GPL", "2", "2.0"),
    "GPL-3.0-only": _gnu("General Public License", "GPL", "3", "3.0"),
    "LGPL-2.1-only": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0-only": _gnu("Lesser General Public License", "LGPL", "3", "3.0"),
    "AGPL-3.0-only": _gnu("Affero General Public License", "AGPL", "3", "3.0"),
    "MPL-1.1": [*_versions("Mozilla Public License", "1.1"), "MPL 1.1"],
    "MPL-2.0": [*_versions("Mozilla Public License", "2.0"), "MPL 2.0"],
    "EPL-1.0": [*_versions("Eclipse Public License", "1.0"), "EPL 1.0"],
    "EPL-2.0": [*_versions("Eclipse Public License", "2.0"), "EPL 2.0"],
    "BSL-1.0": [*_versions("Boost Software License", "1.0"), "Boost Software License"],
    "Artistic-2.0": _versions("Artistic License", "2.0"),
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "WTFPL": ["WTFPL"],
    "CC-BY-4.0": _cc("BY", "Attribution"),
    "CC-BY-SA-4.0": _cc("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _cc("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _cc("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _cc("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _cc("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 license", "Creative Commons Zero v1.0 Universal"],
}


def _full_texts() -> list[tuple[str, str]]:
    """Licences and notices from files named by SPDX identifier, with a word for what else they are."""
    found = [(re.sub(r"(\.[a-z]+)+$", "", f.name), f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return sorted(found)


def _spellings(license_id: str, text: str) -> list[tuple[str, str]]:
    """A full text with and without its title, list numbers and appendix; long ones hold their title."""
    end = re.search("END OF TERMS AND CONDITIONS", text)
    bodies = [text] + ([text[: end.end()], text[: end.start()]] if end else [])
    bodies += [re.sub(r"(?m)^\s*\d\.\s", "", body) for body in bodies]
    names = NAMES.get(license_id, []) if len(text) < 2_000 else []
    titles = ["", *(the + name + "\n" for name in names for the in ("", "The "))]
    return [(license_id, title + body) for body in bodies for title in titles]


def _known_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and texts: full licences, standard notices and sentences that name a licence."""
    full = _full_texts()
    texts = [pair for license_id, text in full for pair in _spellings(license_id, text)]
    texts += [(i, f"Licensed under the {name}") for i, names in NAMES.items() for name in names]
    texts += [(i, f"SPDX-License-Identifier: {i}") for i in sorted({*NAMES, *(i for i, _ in full)})]
    return texts + [("CC0-1.0", f"This work is dedicated to the public domain under {name}") for name in NAMES["CC0-1.0"]]


KNOWN_TEXTS = _known_texts()


def canonical(text: Column) -> Column:
    """The form in which texts are compared: words in lower case, single-spaced."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    for pattern, common in [(HOLDER, " neither the names of "), (ADDRESS, " "), (NOTICE_START, " licensed under "), (NOTICE_END, " ")]:
        words = F.regexp_replace(words, pattern, common)
    return F.trim(words)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``license_id`` and ``digest`` of each known text, and whether it is ``anchored``: has one of ``ANCHORS``."""
    known = spark.createDataFrame(texts, "license_id string, text string").select("license_id", canonical(F.col("text")).alias("text"))
    return known.where("text != ''").select("license_id", F.sha2("text", 256).alias("digest"), _may_match(F.col("text")).alias("anchored")).distinct()


def _may_match(text: Column) -> Column:
    lowered = F.lower(text)
    test = F.lit(False)
    for anchor in ANCHORS:
        test = test | F.contains(lowered, F.lit(anchor))
    return test


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per match: ``id, license_id, line`` (from 1; null when the whole text matched).

    Texts without any of ``ANCHORS`` are passed over only if ``known`` says that all its texts have one.
    """
    anchored = "anchored" in known.columns and known.where(~F.col("anchored")).isEmpty()
    test = _may_match if anchored else lambda text: text.isNotNull() & (text != "")
    likely = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(test(F.col("text")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("text").alias("text")))
    lines = F.transform(F.split("text", "\n"), lambda t, i: F.struct((i + 1).cast("int").alias("line"), t.alias("text")))
    several = F.when(F.contains("text", F.lit("\n")), F.concat(whole, lines)).otherwise(whole)
    units = likely.select("id", F.inline(F.filter(several, lambda u: test(u["text"]))))
    digests = units.select("id", "line", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.join(known, "digest").select("id", "license_id", "line")
