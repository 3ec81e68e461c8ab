from pathlib import Path

from ledgerflow.llm import licenses
from ledgerflow.llm.licenses import ANCHORS, KNOWN_TEXTS, canonical, find_licenses, known_digests
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns

MIT = next(t for i, t in KNOWN_TEXTS if t.startswith("MIT License"))


def test_every_known_text_has_an_anchor(spark):
    known = spark.createDataFrame(KNOWN_TEXTS, "i string, t string").select(canonical("t").alias("c")).collect()
    assert all(any(a in r.c for a in ANCHORS) for r in known)


def test_whole_texts_and_lines_are_found(spark):
    texts = [
        MIT.replace("\n", " ").upper(),
        MIT.replace("MIT License\n", "MIT Licence\n\nCopyright (c) 2020 A. Person\n\n"),
        "Some prose.\n* Released under the MIT licence!\nMore.\nLicensed under CC-BY-NC 4.0",
        "Released under the MIT License. And more words on that line.",
        "Licensed under the Apache License, Version 2.0.",
        None,
        "",
        "license " * 50_000,
        MIT + " Except on Sundays.",
    ]
    docs = with_clashing_columns(docs_df(spark, texts), ["id", "line", "digest", "license_id"])
    got = sorted(((r.id, r.line or 0, r.license_id) for r in find_licenses(docs, known_digests(spark)).collect()))
    assert got == [(0, 0, "MIT"), (1, 0, "MIT"), (2, 2, "MIT"), (2, 4, "CC-BY-NC-4.0"), (4, 0, "Apache-2.0")]


def test_repeated_rows_and_empty_table(spark):
    known = known_digests(spark)
    docs = docs_df(spark, [(1, "Released under the MIT License."), (1, "Released under the MIT License."), (None, "licensed under cc by 4.0")])
    assert sorted((r.id or 0, r.license_id) for r in find_licenses(docs, known).collect()) == [(0, "CC-BY-4.0"), (1, "MIT"), (1, "MIT")]
    assert find_licenses(spark.createDataFrame([], SCHEMA), known).collect() == []


def test_full_texts_and_notices_in_other_words_are_found(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    ids = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "Unlicense"]
    texts = ["Copyright (c) 2020 A. Person\nAll rights reserved.\n\n" + (folder / f"{i}.txt").read_text("utf-8") for i in ids]
    texts[2] = texts[2].replace("the copyright holder nor", "Example Works, Inc. nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    texts[3] = texts[3].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
    notices = [
        ("This project is licensed under the terms of the MIT license - see the [LICENSE](LICENSE) file for details.", "MIT"),
        ("# Distributed under the GNU GPL v3", "GPL-3.0-only"),
        ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
        ("The text is released under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ((folder / "GPL-3.0-or-later.notice.txt").read_text("utf-8"), "GPL-3.0-or-later"),
    ]
    found = find_licenses(docs_df(spark, texts + [text for text, _ in notices]), known_digests(spark)).where("line is null")
    assert sorted((r.id, r.license_id) for r in found.collect()) == list(enumerate(ids + [i for _, i in notices]))


def test_no_text_has_two_licenses(spark):
    assert known_digests(spark).groupBy("digest").count().where("count > 1").count() == 0


def test_texts_of_any_words_can_be_known(spark):
    known = known_digests(spark, [("House-1", "Share this freely, and be kind."), ("None", "...")])
    docs = docs_df(spark, ["Share this freely\nand be kind", "One.\nShare this freely and be kind!", "Be kind", "", "?", None])
    for table in (known, known.select("license_id", "digest")):
        assert sorted((r.id, r.line or 0, r.license_id) for r in find_licenses(docs, table).collect()) == [(0, 0, "House-1"), (1, 2, "House-1")]
