"""Licence notices in texts made up for the tests; the notices themselves are the usual ones."""

from __future__ import annotations

import pytest

pytest.importorskip("marketlens.llm")

from marketlens.llm import license_scan

GNU = """# This {what} is free software: you can redistribute it and/or modify
# it under the terms of the GNU {name} Public License as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version."""
BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
CLAUSES = """
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer."""
THIRD = "\n * 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse products."
ISC = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"

TEXTS = {
    "Some words.\nReleased under the MIT License.\nMore.": ["MIT"],
    "His driver's license was renewed.": [], "All rights reserved.": [], "": [], None: [],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "A photo.\nAvailable under CC BY 4.0": ["CC-BY-4.0"],
    "Licensed under CC BY 3.0.": ["CC-BY-3.0"], "This text is licensed under CC BY-SA 4.0, more or less": ["CC-BY-SA-4.0"],
    "import os\n\n" + GNU.format(what="program", name="General", version=3) + "\n\nx = 1": ["GPL-3.0"],
    GNU.format(what="program", name="General", version=2): ["GPL-2.0"],
    GNU.format(what="library", name="Lesser General", version=2.1): ["LGPL-2.1"],
    GNU.format(what="library", name="Lesser General", version=3): ["LGPL-3.0"],
    GNU.format(what="program", name="Affero General", version=3): ["AGPL-3.0"],
    f"/*\n{BSD}\n */": ["BSD"], f"/*\n{BSD}{CLAUSES}\n */": ["BSD-2-Clause"], f"/*\n{BSD}{CLAUSES}{THIRD}\n */": ["BSD-3-Clause"],
    ISC: ["ISC"], "Released under the MIT License.\nReleased under the MIT License.": ["MIT", "MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the": ["MIT"],
    "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.": ["Apache-2.0"],
    "x\n" * 100_000 + "Released under the MIT License.\n" + "y\n" * 100_000: ["MIT"],
    "Released under the MIT License. " * 500: ["MIT"] * 500,
}


def test_each_notice_gets_its_family(spark):
    rows = [(i, text, "x", 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, family string, start int")
    model = license_scan.learn_licenses(spark)
    found = {}
    for r in license_scan.scan_licenses(docs, model).orderBy("doc_id", "word_no").collect():
        found.setdefault(r.doc_id, []).append(r.family)
        assert 0 < r.probability <= 1 and license_scan.TEMPLATE_SHARE <= r.template_share <= 1
    expected = {i: families * (2 if i == 0 else 1) for i, families in enumerate(TEXTS.values()) if families}
    assert {i: f for i, f in found.items() if f != expected.get(i)} == {} and found.keys() == expected.keys()
    assert license_scan.scan_licenses(docs.limit(0), model).count() == 0
