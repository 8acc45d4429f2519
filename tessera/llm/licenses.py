"""Licence detection for source files: notices by TF-IDF similarity, then inheritance from directories."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import stored

MIN_SIMILARITY = 0.75
LICENSE_FILE = r"(?i)(^|/)(licen[sc]es?|copying|unlicense)(\.\w+|-\w+)?$"

# Standard notices of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                     "from this software without specific prior written permission."),
    "BSD-2-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                     "conditions are met:",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0-1.0": ("Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "proprietary": ("All rights reserved.",),
}


def _gnu(kind: str, version: str) -> str:
    name, number = f"gnu {kind}general public license", rf"(?:version |v ?){version}(?![.\w])"
    return rf"{name}\b.{{0,80}}?\b{number}|\b{number} of the {name}\b"


# Notices of related licences are nearly equal.  A notice counts only with the words that tell its licence
# from the others: a pattern for its lower-case words, joined by spaces.
TELLING = {
    "MIT": r"\bmit\b|to deal in the software without restriction",
    "Apache-2.0": r"\bapache license (?:version |v ?)?2(?:\.0)?(?![.\w])",
    "GPL-2.0": _gnu("", r"2(?:\.0)?"),
    "GPL-3.0": _gnu("", r"3(?:\.0)?"),
    "LGPL-2.1": _gnu("lesser ", r"2\.1"),
    "LGPL-3.0": _gnu("lesser ", r"3(?:\.0)?"),
    "AGPL-3.0": _gnu("affero ", r"3(?:\.0)?"),
    "ISC": r"provided that the above copyright notice and this permission notice appear",
    "MPL-2.0": r"\bmozilla public license (?:version |v ?)?2\.0",
    "CC-BY-4.0": r"\b(?:cc by|creative commons attribution) 4\.0",
    "CC-BY-SA-4.0": r"\b(?:cc by sa|creative commons attribution share ?alike) 4\.0",
    "CC-BY-NC-4.0": r"\b(?:cc by nc|creative commons attribution non ?commercial) 4\.0",
    "CC0-1.0": r"\bcc0\b|waived all copyright and related",
}
# Both BSD licences open alike; a later clause makes it the longer one.
ENDORSEMENT = re.compile(r"\bendorse\s+or\s+promote\s+products\b", re.I)

_WORD = re.compile(r"[^\W_]+(?:\.\d+)?")


def terms(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def passages(text: str) -> Iterator[str]:
    """Each line, then each run of lines between blank ones: a notice may stand alone or be wrapped."""
    bare = [line.strip(" \t\r/*#;-") for line in text.split("\n")]
    yield from filter(None, bare)
    for run in "\n".join(bare).split("\n\n"):
        if "\n" in run.strip("\n"):
            yield run


class Matcher:
    """Licence templates as sparse TF-IDF vectors; words of no template weigh as much as the rarest one."""

    def __init__(self, templates: Mapping[str, Sequence[str]], seen_in: Mapping[str, int], files: int, min_similarity: float = MIN_SIMILARITY):
        self.idf = {w: log((1 + files) / (1 + seen_in.get(w, 0))) + 1 for notices in templates.values() for n in notices for w in terms(n)}
        self.other = max(self.idf.values())
        self.least = min_similarity
        self.names = [name for name, notices in templates.items() for _ in notices]
        self.telling = [re.compile(TELLING.get(name, "")) for name in self.names]
        self.holders: dict[str, list[tuple[int, float]]] = {w: [] for w in self.idf}  # templates with a word, and its weight there times its own
        for i, notice in enumerate(n for notices in templates.values() for n in notices):
            vector = {w: n * self.idf[w] for w, n in Counter(terms(notice)).items()}
            length = sqrt(sum(x * x for x in vector.values()))
            for w, x in vector.items():
                self.holders[w].append((i, x / length * self.idf[w]))

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose notice is most like any passage of the text, and the cosine of the two.

        Without such a licence, the highest cosine of all is given.
        """
        found, likeness, most = None, 0.0, 0.0
        for passage in passages(text or ""):
            words = terms(passage)
            counts = Counter(words)
            known = counts.keys() & self.holders.keys()
            if not known:
                continue
            cosines = [0.0] * len(self.names)
            for w in sorted(known):
                for i, x in self.holders[w]:
                    cosines[i] += counts[w] * x
            length = sqrt(sum((n * self.idf.get(w, self.other)) ** 2 for w, n in counts.items()))
            highest = max(cosines) / length
            most = max(most, highest)
            if highest >= self.least:
                joined = " ".join(words)
                for name, telling, cosine in zip(self.names, self.telling, cosines):
                    if cosine / length >= self.least and cosine / length > likeness and telling.search(joined):
                        found, likeness = name, cosine / length
        if found == "BSD-2-Clause" and ENDORSEMENT.search(text):
            found = "BSD-3-Clause"
        return found, likeness if found else most


def detect(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``path, similarity, license`` by each file's own text.

    The licence is null below ``min_similarity``, and where a notice lacks the
    words that tell its licence from related ones, such as the version.
    Word weights come from how many of all files hold each template word.
    """
    vocabulary = {w for notices in templates.values() for n in notices for w in terms(n)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, files = Counter(), 0
        for batch in batches:
            files += len(batch)
            for text in batch["text"]:
                seen.update(vocabulary.intersection(terms(text or "")))
        yield pd.DataFrame({"word": ["", *seen], "n": [files, *seen.values()]})

    counts = {r.word: r.n for r in files.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    matcher = files.sparkSession.sparkContext.broadcast(Matcher(templates, counts, counts.get("", 0), min_similarity))

    @F.pandas_udf("license string, similarity double")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.value.best(t) for t in texts], columns=["license", "similarity"]).astype({"license": object})

    return files.select("path", match("text").alias("m")).select("path", "m.similarity", "m.license")


def inherit(detected: DataFrame) -> DataFrame:
    """Give files without a licence the one of the nearest directory above them that has a licence file.

    Adds ``inherited_from``, that directory.  Each distinct directory is joined once
    with its ancestors; of several licence files in one directory the most similar
    one counts, then the first by name.  The empty path is the top directory.
    """
    directory = F.regexp_replace(F.coalesce("path", F.lit("")), "/?[^/]*$", "")
    placed = detected.withColumn("directory", directory)
    licensed = (placed.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy("directory")
                .agg(F.max_by("license", F.struct("similarity", "license")).alias("given")))
    parts = F.split("directory", "/")
    above = placed.select("directory").distinct().select(
        "directory", F.explode(F.concat(F.array(F.struct(F.lit(0).alias("depth"), F.lit("").alias("ancestor"))), F.transform(
            F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: F.col("directory") != ""),
            lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, F.lit(1), i), "/").alias("ancestor"))))).alias("up")).select("directory", "up.*")
    nearest = stored(above.join(licensed.withColumnRenamed("directory", "ancestor"), "ancestor").groupBy("directory")
                     .agg(F.max_by(F.struct("given", "ancestor"), "depth").alias("near")), "directory-licences")
    return placed.join(nearest, "directory", "left").select(
        "path", "similarity", F.coalesce("license", "near.given").alias("license"),
        F.when(F.col("license").isNull(), F.col("near.ancestor")).alias("inherited_from"))


def licenses(files: DataFrame) -> DataFrame:
    """The licence of every file: its own notice's, or else that of the nearest directory above with a licence file.

    ``files`` has ``path`` and ``text``; other columns are not read.  Null and empty
    texts have no notice of their own; a null path lies in the top directory;
    repeated rows give repeated results.
    """
    return inherit(stored(detect(files), "file-licences"))
