from collections import Counter
from textwrap import fill

from claimsight.llm import jobs
from claimsight.llm.licenses import NOTICES, NoticeFinder, find_licenses

PLAIN = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def test_every_notice_is_told_from_the_others():
    finder = NoticeFinder(NOTICES)
    for license_id, wording in NOTICES:
        assert [m.license for m in finder.find(f"Some text.\n\n{wording}\n\nMore text.")] == [license_id], wording
        assert [m.license for m in finder.find(wording.replace(" ", "\n", 3))] == [license_id], wording


def test_changed_wording_and_ordinary_text():
    finder = NoticeFinder(NOTICES)
    (match,) = finder.find("ä This work is licenced under the GNU General Public License version 3")
    assert match.license == "GPL-3.0" and match.missing == ["licensed"] and match.added == ["licenced"]
    assert finder.find("A driving licence is not a license to speed. They licensed the song.") == []
    assert finder.find("This work is licensed under the GNU General Public License, version 9.") == []
    (match,) = finder.find("x " * 20_000 + "Released under the MIT License." + " y" * 20_000)
    assert match.license == "MIT"


def test_wrapped_notices_in_long_paragraphs():
    finder = NoticeFinder(NOTICES)
    filler = "\n".join(["plain words of an ordinary line"] * 200)
    wrapped = {i: fill(wording, 60) for i, wording in NOTICES if i in ("MIT", "GPL-3.0") and len(wording) > 100}
    for license_id, notice in wrapped.items():
        assert [m.license for m in finder.find(f"{filler}\n{notice}\n{filler}")] == [license_id]
        both = finder.find(f"Licensed under CC BY-NC 4.0.\n{filler}\n{notice}\n{filler}")
        assert [m.license for m in both] == ["CC-BY-NC-4.0", license_id]


def test_several_notices_on_one_line():
    finder = NoticeFinder(NOTICES)
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    assert [(m.license, text[m.begin:m.end]) for m in finder.find(text)] == [
        ("MIT", "Released under the MIT License"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]
    grant = next(wording for i, wording in NOTICES if i == "MIT" and len(wording) > 100)
    for n_between in range(0, 80, 5):
        line = f"{'before ' * 100}a license {'word ' * n_between}{grant}{' after' * 100}"
        assert [(m.license, line[m.begin:m.end]) for m in finder.find(line)] == [("MIT", grant)]
    assert len(finder.find(f"{grant} {grant}\n{text}")) == 4


def test_licences_of_nearly_the_same_wording():
    finder = NoticeFinder(NOTICES)
    header = ("# This {} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as\n"
              "# published by the Free Software Foundation; either version {}\n# of the License, or (at your option) any later version.")
    for work, name, version, license_id in [
            ("program", "General", "2", "GPL-2.0"), ("program", "General", "3", "GPL-3.0"), ("library", "General", "2", "GPL-2.0"),
            ("library", "Lesser General", "2.1", "LGPL-2.1"), ("library", "Library General", "2", "LGPL-2.0"),
            ("program", "Lesser General", "3", "LGPL-3.0"), ("program", "Affero General", "3", "AGPL-3.0")]:
        assert [m.license for m in finder.find(header.format(work, name, version))] == [license_id]
    assert finder.find(header.format("program", "Affero General", "2")) == []
    clauses = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "1. Redistributions of source code must retain the above copyright\n   notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright\n   notice, this list of conditions and the following disclaimer in the\n"
        "   documentation and/or other materials provided with the distribution.",
        "3. Neither the name of the University nor the names of its contributors\n   may be used to endorse or promote products derived from this software\n"
        "   without specific prior written permission."]
    for n, license_id in [(1, "LicenseRef-BSD"), (3, "BSD-2-Clause"), (4, "BSD-3-Clause")]:
        text = "\n\n".join([*clauses[:n], "THIS SOFTWARE IS PROVIDED \"AS IS\""])
        assert [m.license for m in finder.find(text)] == [license_id]
    for text, license_id in [("Licensed under CC BY NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC-BY-4.0", "CC-BY-4.0"),
                             ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0")]:
        assert [m.license for m in finder.find(text)] == [license_id]


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    found = {r.doc_id: r.licenses for r in jobs.license_scan(spark, folder).collect()}
    expected = {k: sorted({i for line, i in PLAIN.items() if line in (t or "")}) for k, t in texts.items()}
    assert Counter(map(tuple, found.values())) == Counter(map(tuple, expected.values())) and found == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0)], "doc_id long, text string, notices int")
    assert [r.notices for r in find_licenses(docs).collect()] == [[], [], []]
    assert find_licenses(docs.limit(0)).count() == 0
