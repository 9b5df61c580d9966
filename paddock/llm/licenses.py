"""Finds the licence of each file: from its own notices, else from the licence
file of the nearest directory above it.

A notice is a line or paragraph that mentions a licence term, or a licence file
as a whole. It is compared with templates by the cosine of sparse TF-IDF vectors,
among those whose licence has the name and version that the notice states. An SPDX
identifier is taken at its word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from paddock.llm.license_templates import NOTICES, RESERVED, TEXTS

#: Least cosine with a template; plain prose stays below 0.3.
LEAST = 0.6
#: Tasks over which the folders below one directory are spread.
SPREAD = 16
#: Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^copyright"

_TERM = re.compile(r"licen[cs]e|copyright|rights reserved|public domain|permission|redistribut"
                   r"|spdx|creative commons|\bcc[ -]by|\bcc0", re.I)
_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)")
_VERSION = re.compile(r"-(\d+\.\d+)$")
#: The older name of the Lesser GPL.
_LIBRARY = re.compile(r"library(?=\W+general\W+public)")
#: The clause that the BSD licence of two clauses lacks.
_ENDORSE = re.compile(r"endorse\W+or\W+promote", re.I)
#: Words that name a licence: a notice must have those of its template.
_NAMES = {"apache", "mit", "bsd", "mozilla", "eclipse", "gnu", "commons", "cc", "cc0"}
#: Words that make another licence of a name: a notice has just those of its template.
_KINDS = {"lesser", "affero", "sharealike", "noncommercial", "noderivatives", "sa", "nc", "nd"}


def words(text: str) -> Counter:
    return Counter(_WORD.findall(_LIBRARY.sub("lesser", text.lower())))


class Templates:
    """Unit vectors of the templates, and an index from word to templates."""

    def __init__(self):
        known = [(name, words(t)) for group in (NOTICES, TEXTS)
                 for name, texts in group.items() for t in texts]
        self.marks = [self.marks_of(name, counts) for name, counts in known]
        found_in = Counter(w for _, counts in known for w in counts)
        self.names = [name for name, _ in known]
        self.weight = {w: 1 + math.log((1 + len(known)) / (1 + n)) for w, n in found_in.items()}
        self.unknown = 1 + math.log(1 + len(known))
        self.index: dict[str, list[tuple[int, float]]] = {}
        for i, (_, counts) in enumerate(known):
            for w, x in self.vector(counts).items():
                self.index.setdefault(w, []).append((i, x))

    @staticmethod
    def marks_of(name: str, counts: Counter) -> tuple[set[str], set[str], set[str]]:
        """Names, kinds and spellings of the version that a notice must have."""
        version = _VERSION.search(name)
        return (_NAMES & counts.keys(), _KINDS & counts.keys(),
                {version[1], version[1].removesuffix(".0")} if version else set())

    def agrees(self, i: int, counts: Counter) -> bool:
        names, kinds, versions = self.marks[i]
        return (names <= counts.keys() and (not names or kinds == _KINDS & counts.keys())
                and (not versions or not versions.isdisjoint(counts)))

    def vector(self, counts: Counter) -> dict[str, float]:
        weights = {w: (1 + math.log(n)) * self.weight.get(w, self.unknown) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()}

    def nearest(self, text: str) -> tuple[float, str]:
        """Highest cosine and its licence; the first by name of equal ones."""
        counts = words(text)
        scores: Counter = Counter()
        for w, x in self.vector(counts).items():
            for i, y in self.index.get(w, ()):
                scores[self.names[i], i] += x * y
        agreed = (s for s in scores.items() if s[1] >= LEAST and self.agrees(s[0][1], counts))
        best = max(agreed, key=lambda s: (round(s[1], 9), s[0]), default=None)
        return (0.0, "") if best is None else (best[1], best[0][0])


@lru_cache(maxsize=1)
def templates() -> Templates:
    return Templates()


def full_texts() -> list[str]:
    """The templates that are whole licence texts."""
    return [t for texts in TEXTS.values() for t in texts]


def notices(text: str) -> set[str]:
    """Lines and paragraphs of the whole text that mention a licence term."""
    if not _TERM.search(text):
        return set()
    return {x for x in [*text.split("\n"), *re.split(r"\n[^\w\n]*\n", text)] if _TERM.search(x)}


def best_notice(text: str | None, whole: bool) -> tuple[str | None, float | None]:
    found = notices(text or "")
    if whole and text:
        found.add(text)
    if found and (stated := _SPDX.search(text)):
        return re.sub(r"-only\b|-or-later\b|\+", "", stated[1]), 1.0
    # a licence counts before the formula that often stands beside it
    score, name = max(map(templates().nearest, found), default=(0.0, ""),
                      key=lambda s: (s[0] >= LEAST and s[1] != RESERVED, s))
    if name == "BSD-2-Clause" and _ENDORSE.search(text):
        name = "BSD-3-Clause"
    return (name, round(score, 6)) if score >= LEAST else (None, None)


MATCH = T.StructType([T.StructField("license", T.StringType()), T.StructField("score", T.DoubleType())])


@F.pandas_udf(MATCH)
def match(text: pd.Series, whole: pd.Series) -> pd.DataFrame:
    """The licence that each text states, and its cosine; null if none."""
    return pd.DataFrame([best_notice(t, bool(w)) for t, w in zip(text, whole)],
                        columns=["license", "score"]).astype({"score": "float64"})


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` with ``license``, ``score`` and ``found_in``: the file's own
    path, the directory it inherits from, or null where there is no licence.

    Directories are looked up once each, by joining every directory above them
    with those that have a licence file; the deepest counts, and there the best
    match. A null text states no licence; a file without path inherits none. An
    existing column with the name of a result is replaced.
    """
    new = {"license", "score", "found_in", "folder", "own"}
    own = [c for c in files.columns if c.lower() not in new]
    name = F.substring_index(path, "/", -1)
    folder = F.when(F.col(path).contains("/"), F.expr(
        f"substring(`{path}`, 1, length(`{path}`) - length(substring_index(`{path}`, '/', -1)) - 1)")
    ).when(F.col(path).isNotNull(), F.lit(""))
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    found = files.select(*own, folder.alias("folder"), match(F.col(text), is_license).alias("own"))
    licensed = (files.where(is_license).select(folder.alias("above"),
                                              match(F.col(text), F.lit(True)).alias("own"))
                .where("own.license IS NOT NULL").groupBy("above")
                .agg(F.max(F.struct(F.col("own.license") != RESERVED, "own.score", "own.license"))
                     .alias("stated")))
    parts = F.split("folder", "/")
    above = (files.select(folder.alias("folder")).where("folder IS NOT NULL").distinct()
             .select("folder", F.explode(F.transform(
                 F.sequence(F.lit(0), F.size(parts)),
                 lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above"))
             .distinct())
    # every folder lies below the root: no task may get all that share an ancestor
    above = above.withColumn("part", F.pmod(F.xxhash64("folder"), F.lit(SPREAD)).cast("int"))
    licensed = licensed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    inherited = (above.join(licensed, ["above", "part"]).groupBy("folder")
                 .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated")).alias("from")))
    stated = F.col("own.license").isNotNull()
    return found.join(inherited, "folder", "left").select(
        *own, F.coalesce("own.license", "from.stated.license").alias("license"),
        F.when(stated, F.col("own.score")).otherwise(F.col("from.stated.score")).alias("score"),
        F.when(stated, F.col(path)).otherwise(F.col("from.above")).alias("found_in"))
