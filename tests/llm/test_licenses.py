import random
import re

from marketflow.llm import licenses


def found(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    result = {name: set() for name in texts}
    for row in licenses.find_notices(df).collect():
        result[row.doc_id].add(row.license)
    return result


def test_usual_headers_and_short_forms(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or later.")
    texts = {
        "MIT": "My tool. Licensed under the MIT License. Have fun.",
        "CC-BY-SA-4.0": "Text and pictures: licensed under CC BY-SA 4.0, see below.",
        "GPL": gnu.format(""),
        "LGPL": gnu.format("Lesser "),
        "AGPL": gnu.format("Affero "),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice appears in all copies.",
    }
    assert found(spark, texts) == {name: {name} for name in texts}


def test_forms_name_their_own_license(spark):
    forms = {f"{name}|{i}": form for i, (name, form) in enumerate(licenses.all_forms())}
    got = found(spark, {key: f"Some words before. {form} Some words after." for key, form in forms.items()})
    assert {key: names for key, names in got.items() if names != {key.split("|")[0]}} == {}


def test_notices_wrapped_in_comments(spark):
    texts = {}
    for name in ("BSD", "MIT-permission"):
        words = licenses.NOTICES[name].split()
        lines = [" ".join(words[i : i + 6]) for i in range(0, len(words), 6)]
        texts[f"{name} *"] = "/*\n * " + "\n * ".join(lines) + "\n */\nint main;"
        texts[f"{name} #"] = "# " + "\n# ".join(lines) + "\nimport os"
    assert found(spark, texts) == {key: {key.split()[0]} for key in texts}


def test_one_license_for_each_place(spark):
    texts = {
        "two": "This work is licensed under the GNU General Public License, version 2. Enjoy.",
        "three": "This work is licensed under the GNU General Public License, version 3. Enjoy.",
        "both": "Code: GNU General Public License, version 2. " + "Other words stand between. " * 5
                + "Pictures: licensed under CC BY-SA 4.0",
        "tag": "// SPDX-License-Identifier: MIT\nint main;",
        "no tag": "// SPDX-License-Identifier: MITRE\nint main;",
    }
    assert found(spark, texts) == {"two": {"GPL-2.0"}, "three": {"GPL-3.0"}, "both": {"GPL-2.0", "CC-BY-SA-4.0"},
                                   "tag": {"MIT"}, "no tag": set()}


def test_matches_equal_a_search_at_every_position(spark):
    rng = random.Random(4)
    filler = [f"w{i}" for i in range(50)]
    notices = {name: form for name, form in licenses.NOTICES.items() if name in ("BSD", "MIT-permission", "Zlib", "Unlicense")}
    split = lambda text: [w for w in re.split(licenses.SEPARATORS + "+", text.lower()) if w]
    grams = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    texts, expected = {}, {}
    for n in range(60):  # notices with some words replaced, at any place of a text
        name = rng.choice(sorted(notices))
        words = split(notices[name])
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        words = rng.choices(filler, k=rng.randrange(90)) + words + rng.choices(filler, k=rng.randrange(90))
        texts[str(n)] = " ".join(words)
        expected[str(n)] = {m for m, form in notices.items()
                            if len(grams(split(form)) & grams(words)) >= 0.8 * len(grams(split(form)))}
    df = spark.createDataFrame([*texts.items(), (None, "x"), ("empty", ""), ("null", None)], "doc_id string, text string")
    got = {name: set() for name in texts}
    for row in licenses.find_notices(df, notices).collect():
        got[row.doc_id].add(row.license)
    assert got == expected
