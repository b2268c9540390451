"""Licences of files, from their own notices or the nearest licence file above.

Every stretch of a file is compared with the full texts of licences, their
standard headers and the short notices that name them, by the cosine of sparse
TF-IDF vectors. A stretch has as many words as the text it is compared with, so
line breaks and comment marks don't matter. Words count by how rare they are in
the corpus itself. A file without a notice of its own inherits the licence of
the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.work import shipped, small_side, stored

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A stretch of a file is a template's text from this cosine on.
THRESHOLD = 0.7
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)\b"

_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")

# Licences by name: SPDX identifier, name, and the words of it that no notice may lack.
NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0", "apache 2.0"),
    ("Apache-1.1", "the Apache License, Version 1.1", "apache 1.1"),
    ("MIT", "the MIT License", "mit"),
    ("ISC", "the ISC License", "isc"),
    ("0BSD", "the BSD Zero Clause License", "bsd zero"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2"),
    ("BSD-2-Clause", "the Simplified BSD License", "bsd simplified"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3"),
    ("BSD-3-Clause", "the New BSD License", "bsd new"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1", "mozilla 1.1"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "mozilla 2.0"),
    ("EPL-1.0", "the Eclipse Public License, version 1.0", "eclipse 1.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0", "eclipse 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0", "boost 1.0"),
    ("OFL-1.1", "the SIL Open Font License, Version 1.1", "font 1.1"),
    ("Zlib", "the zlib License", "zlib"),
    ("Unlicense", "the Unlicense", "unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal", "cc0 1.0"),
    ("GFDL-1.2", "the GNU Free Documentation License, version 1.2", "documentation 1.2"),
    ("GFDL-1.3", "the GNU Free Documentation License, version 1.3", "documentation 1.3"),
]
# GNU licences: short name, the word that tells them apart, name, versions.
GNU = [
    ("GPL", "general", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "library", "GNU Library General Public License", ("2",)),
    ("LGPL", "lesser", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "affero", "GNU Affero General Public License", ("3",)),
]
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
    the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in
    the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this program."""
# Creative Commons licences by their conditions.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
HEADERS = [
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
        "apache 2.0",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "mozilla 2.0",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """Full texts, standard headers and naming notices: ``license``, ``text``,
    and ``needs``, words that a file must have to match."""
    names, found = list(NAMES), list(HEADERS)
    for short, telling, name, versions in GNU:
        for v in versions:
            spdx = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            names += [(spdx, f"the {name}, version {v}", f"{telling} {v}"), (spdx, f"the GNU {short} v{v}", f"{short} v{v}"), (spdx, f"the {short}v{v}", f"{short}v{v}")]
            found.append((spdx, GNU_HEADER.format(name=name, version=v), f"{telling} {v}"))
    for short, name in COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = {"4.0": " International", "3.0": " Unported"}.get(v, "")
            names += [(f"CC-{short}-{v}", f"a Creative Commons {name} {v}{kind} License", f"{name} {v}"), (f"CC-{short}-{v}", f"CC {short} {v}", f"CC {short} {v}")]
    for spdx, name, needs in names:
        found += [(spdx, f"{verb} under {name}", needs) for verb in ("Licensed", "Released")]
    found += [(spdx, f"SPDX-License-Identifier: {spdx}", f"SPDX {spdx}") for spdx in sorted({n[0] for n in names})]

    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    # Licences of one family share their wording, but for the names.
    texts["AGPL-3.0"] = re.sub("GNU (General Public License)", r"GNU Affero \1", texts["GPL-3.0"], flags=re.I)
    shared = texts.pop("CC-BY-SA-4.0")
    found += [(f"CC-{short}-4.0", shared.replace(COMMONS["BY-SA"], name), f"{name} 4.0") for short, name in COMMONS.items()]
    found += [(spdx, text, "") for spdx, text in sorted(texts.items())]
    return spark.createDataFrame(found, "license string, text string, needs string")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Scanner:
    """Finds the template that explains most of a file's text."""

    def __init__(self, templates: list[tuple[str, str, str]], files: dict[str, int], total: int):
        """``files``: how many of all ``total`` files each word occurs in."""
        counts = [Counter(words_of(text)) for _, text, _ in templates]
        self.ids = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        idf = np.log((total + 1) / (np.array([files.get(w, 0) for w in self.ids], float) + 1)) + 1
        # Squared weights; words outside the templates count as the rarest.
        self.weights = np.append(idf, idf.max(initial=1.0)) ** 2
        self.licenses = [t[0] for t in templates]
        self.needs = [frozenset(words_of(t[2])) for t in templates]
        self.lengths = [c.total() for c in counts]
        self.terms = [np.array([self.ids[w] for w in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), float) for c in counts]
        self.norms = np.array([n @ self.weights[t] for t, n in zip(self.terms, self.times)])
        self.shares = np.zeros((len(self.ids), len(templates)), np.float32)
        for i, (t, n) in enumerate(zip(self.terms, self.times)):
            self.shares[t, i] = n * self.weights[t] / max(self.norms[i], 1e-9)

    def best(self, text: str | None) -> tuple[str, float, float] | None:
        """Licence, cosine, and how much of the text the template explains: the
        squared length of the matching stretch less that of its difference from
        the template. A longer match explains more than a short one inside it."""
        words = words_of(text)
        present = self.ids.keys() & set(words)
        if not present:
            return None
        # By Cauchy's inequality no cosine exceeds the root of the share of a template's weight that the file's words have.
        reach = self.shares[[self.ids[w] for w in present]].sum(axis=0)
        possible = [i for i in np.flatnonzero(reach >= THRESHOLD**2 - 1e-4) if self.needs[i] <= present]
        if not possible:
            return None
        ids = np.fromiter((self.ids.get(w, len(self.ids)) for w in words), np.int64, len(words))
        weights = self.weights[ids]
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        matches = [m for i in possible if (m := self._match(i, ids, weights, sums))]
        return max(((self.licenses[i], score, gain) for i, score, gain in matches), key=lambda m: (m[2], m[1], m[0]), default=None)

    def _match(self, i: int, ids: np.ndarray, weights: np.ndarray, sums: np.ndarray) -> tuple[int, float, float] | None:
        terms, times, length = self.terms[i], self.times[i], self.lengths[i]
        place = np.full(len(self.weights), len(terms), np.int64)
        place[terms] = np.arange(len(terms))
        places = place[ids]
        roots = np.sqrt(times) * self.weights[terms]

        def dot(start: int) -> float:
            return float(np.sqrt(np.bincount(places[start : start + length], minlength=len(terms) + 1)[:-1]) @ roots)

        def cosine(start: int) -> float:
            return dot(start) / float(np.sqrt((sums[min(start + length, len(ids))] - sums[start]) * self.norms[i]))

        # The same inequality for the words of each stretch.
        inside = np.concatenate([[0.0], np.cumsum(np.where(places < len(terms), weights, 0.0))])
        starts = np.arange(len(ids))
        ends = np.minimum(starts + length, len(ids))
        starts = starts[inside[ends] - inside[starts] >= (THRESHOLD**2 - 1e-6) * (sums[ends] - sums[starts])]
        if not len(starts):
            return None
        # Long templates are laid on in steps, then moved to where they fit best.
        step = max(1, length // 16)
        score, start = max((cosine(s), -s) for s in starts[::step].tolist())
        start = -start
        while step := step // 2 if step > 1 else 0:
            for _ in range(2):
                near = [s for s in (start - step, start + step) if 0 <= s < len(ids)]
                score, start = max([(score, start), *((cosine(s), s) for s in near)])
        held = set(ids[start : start + length].tolist())
        if score < THRESHOLD or not all(self.ids[w] in held for w in self.needs[i]):
            return None
        return i, min(score, 1.0), 2 * dot(start) - float(self.norms[i])


def _notices(files: DataFrame, templates: DataFrame) -> DataFrame:
    """(path, license, score) of the best template for each file that has a notice."""
    needs = F.col("needs") if "needs" in templates.columns else F.lit("")
    known = [tuple(r) for r in templates.select("license", "text", F.coalesce(needs, F.lit(""))).collect()]
    vocabulary = frozenset(w for _, text, _ in known for w in words_of(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*found, None], pa.string()), pa.array([*found.values(), total], pa.int64())], ["term", "n"])

    counted = files.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    occurs = {r["term"]: r["n"] for r in counted.collect()}
    scanner = shipped(files.sparkSession, Scanner(known, occurs, occurs.get(None, 0)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(path.as_py(), *best) for path, text in zip(*batch.columns) if (best := scanner().best(text.as_py()))]
            if rows:
                kinds = (pa.string(), pa.string(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["path", "license", "score", "gain"])

    found = files.select("path", "text").mapInArrow(scan, "path string, license string, score double, gain double")
    best = F.max(F.struct("gain", "score", "license"))
    return found.groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.score")


def directory_of(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """``files`` (path, text and any others) with ``license``, the ``score`` of
    its own notice, and ``license_from``: "file", the directory it is inherited
    from, or null where no licence applies.

    Null texts have no notice, null paths no directory. Of licence files in one
    directory, the best match counts; of notices in one file too. Rows that
    share a path share its licence."""
    if templates is None:
        templates = license_templates(files.sparkSession)
    rows = files.select(F.col("path").cast("string"), F.col("text").cast("string")).filter("path is not null")
    notices = stored(_notices(rows, templates), "license-notices")

    name = F.regexp_extract("path", r"([^/]*)$", 1)
    holders = notices.filter(name.rlike(LICENSE_FILE)).groupBy(directory_of(F.col("path")).alias("holder"))
    holders = holders.agg(F.max(F.struct("score", "license")).alias("best")).select("holder", F.col("best.license").alias("held"))
    # Inheritance is settled once per directory, not per file.
    directories = rows.select(directory_of(F.col("path")).alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    inherited = directories.select("directory", F.explode(F.array_distinct(above)).alias("holder")).join(holders, "holder")
    inherited = inherited.groupBy("directory").agg(F.max_by(F.struct("holder", "held"), F.length("holder")).alias("from"))
    inherited = stored(inherited, "directory-licenses")

    kept = [files[c] for c in files.columns if c not in ("text", "license", "score", "license_from")]
    own = notices.select(F.col("path").alias("own_path"), F.col("license").alias("own_license"), F.col("score").alias("own_score"))
    joined = files.join(small_side(own), files["path"] == F.col("own_path"), "left")
    joined = joined.join(small_side(inherited), directory_of(files["path"]) == F.col("directory"), "left")
    source = F.when(F.col("own_license").isNotNull(), "file").otherwise(F.col("from.holder"))
    return joined.select(*kept, F.coalesce("own_license", "from.held").alias("license"), F.col("own_score").alias("score"), source.alias("license_from"))
