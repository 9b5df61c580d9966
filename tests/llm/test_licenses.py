import pytest

from paddock.llm.license_templates import TEXTS
from paddock.llm.licenses import best_notice, scan

PROSE = "A plain story about a town and its river. " * 40


@pytest.mark.parametrize("text,expected", [
    (PROSE + "\nReleased under the MIT License.\n" + PROSE, "MIT"),
    ("# Copyright 2019 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
     "# you may not use this file except in compliance with the License.\n\nimport os", "Apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("All rights reserved.", "all-rights-reserved"),
    ("She lost her driving licence when she gave the officer a copyright lecture on a Monday.", None),
    (PROSE, None), ("", None), (None, None)])
def test_notices(text, expected):
    assert best_notice(text, False)[0] == expected


GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the\n"
       "GNU {1}General Public License as published by the Free Software Foundation; either\n"
       "version {2} of the License, or (at your option) any later version.")


@pytest.mark.parametrize("text,expected", [
    (GNU.format("program", "", 2), "GPL-2.0"), (GNU.format("program", "", 3), "GPL-3.0"),
    (GNU.format("library", "", 2), "GPL-2.0"), (GNU.format("library", "Library ", 2), "LGPL-2.0"),
    (GNU.format("library", "Lesser ", "2.1"), "LGPL-2.1"), (GNU.format("program", "Affero ", 3), "AGPL-3.0"),
    (GNU.format("program", "", 7), None), ("Released under the Foo License.", None),
    ("  GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nEveryone may copy it.", "GPL-2.0"),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS", "Apache-2.0"),
    ("Mozilla Public License Version 2.0\n====", "MPL-2.0"),
    ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"), ("Licensed under the Apache License, Version 1.1.", None),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"),
    ("Copyright 2020 Jo\nAll rights reserved.\n\n" + TEXTS["BSD-3-Clause"][0].replace(" 3. ", "\n\n3. "),
     "BSD-3-Clause"),
    ("Copyright 2020 Jo\nAll rights reserved.\n\n" + TEXTS["BSD-2-Clause"][0], "BSD-2-Clause")])
def test_names_and_versions_are_told_apart(text, expected):
    assert best_notice(text, False)[0] == expected
    assert best_notice(text, True)[0] == expected


def test_whole_texts_survive_small_changes():
    for name, (text, *_) in TEXTS.items():
        changed = "Copyright (c) 2021 Jo\n\n" + text.replace("software", "program", 1)
        assert best_notice(changed, True)[0] == name


def test_files_inherit_from_the_nearest_directory(spark):
    mit, isc = TEXTS["MIT"][0], TEXTS["ISC"][0]
    rows = [("LICENSE", mit), ("a/b/COPYING.txt", isc), ("a/b/c/d/x.py", "x = 1"), ("a/y.py", None),
            ("a/b/z.py", "Licensed under the Apache License, Version 2.0."), ("top.py", ""),
            (None, "x"), ("ab/LICENSE", "not a licence text"), ("ab/w.py", "w"), ("ab/w.py", "w"),
            ("/r/s.py", "s")]
    files = spark.createDataFrame([(*r, "mine") for r in rows], "path string, text string, score string")
    found = {r.path: (r.license, r.found_in) for r in scan(files).collect()}
    assert scan(files).count() == len(rows) and scan(files.limit(0)).count() == 0
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/b/COPYING.txt": ("ISC", "a/b/COPYING.txt"),
        "a/b/c/d/x.py": ("ISC", "a/b"), "a/y.py": ("MIT", ""), "a/b/z.py": ("Apache-2.0", "a/b/z.py"),
        "top.py": ("MIT", ""), None: (None, None), "ab/LICENSE": ("MIT", ""), "ab/w.py": ("MIT", ""),
        "/r/s.py": ("MIT", "")}
