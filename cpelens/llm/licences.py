"""Licence scans by canonical digest.

Texts that differ only in case, punctuation, copyright lines or equivalent spellings have
the same canonical form, so a known licence is found by one hash join on its digest.
Besides whole documents, each line is looked up as a text of its own, which finds the
notice lines that name a licence.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word or phrase, as they are without punctuation.
EQUIVALENT = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("acknowledgement", "acknowledgment"),
    ("whilst", "while"),
    ("copyright owner", "copyright holder"),
    ("https ", "http "),
    ("version ", "v"),
)

#: Notices by which public licences are applied.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: Licences known by their full text, each a file, with the titles that people put above it.
TITLES = {
    "Apache-2.0": (),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"),
    "BSL-1.0": (),
    "CC0-1.0": (),
    "GPL-2.0": (),
    "GPL-3.0": (),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "LGPL-2.1": (),
    "LGPL-3.0": (),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "MPL-2.0": (),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
}

#: Passages that differ between published copies of one text; in any copy, all of a row's are as they stand or as replaced.
COPIES = (
    ((r"(?m)^ *Copyright [\[{].*$", ""),),
    ((r"51 Franklin Street, Fifth Floor, Boston, MA +02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),),
    ((r"51 Franklin St(reet)?, Fifth Floor, Boston, MA +02110-1301 +USA(?=\n Everyone)", "<https://fsf.org/>"), (r"write to the Free Software\s+Foundation, Inc\.,\s+51 Franklin[^.]*", "see <https://www.gnu.org/licenses/>")),
    ((r"licenses/why-not-lgpl", "philosophy/why-not-lgpl"),),
    ((r"(?m)^[1-3]\. ", "* "),),
    ((r"COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS"), (r"COPYRIGHT\s+HOLDER OR CONTRIBUTORS", "REGENTS OR CONTRIBUTORS"), (r"name of the copyright holder", "name of the University")),
)
TERMS_END = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of every known full text, in each form in which it is published.

    A text comes with or without a title, with "All rights reserved" or not, with or without
    the advice after its terms, and on one line, where a copyright notice can't be told apart.
    """
    out = []
    for licence, titles in TITLES.items():
        body = (files("cpelens.llm") / "licence_texts" / f"{licence}.txt").read_text(encoding="utf-8")
        copies = [body] + [reduce(lambda t, r: re.sub(*r, t), row, body) for row in COPIES]
        terms = [t.partition(TERMS_END)[0] for t in copies]
        copies += [part for t in terms for part in (t, t + TERMS_END)] if TERMS_END in body else []
        for copy in dict.fromkeys(copies):
            for title in ("", *titles):
                for rights in ("", "All rights reserved.") if titles else ("",):
                    text = f"{title}\n{rights}\n{copy}"
                    out += [(licence, " ".join(text.split())), (licence, text)]
    return out


#: A line that says who holds the copyright. Texts of the Free Software Foundation name it as a part of the licence, and
#: templates leave the name open; both stay, since they run on into other text when lines are wrapped anew.
HOLDER = r"(?m)^[^\S\n]*(?![\s\S]{0,60}free\s+software\s+foundation)(?:copyright\b(?! treaty)[^\n]*(?:\(c\)(?!\s*(?:[<\[{]|year\b))|©|\d{4})|\(c\)[^\n]*\d{4}|©)[^\n]*$"


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, single spaces, one spelling for each word.

    Spellings come last, when line breaks are spaces, so a phrase may be cut anywhere.
    """
    plain = F.regexp_replace(F.lower(text), HOLDER, " ")
    spaced = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, spaced)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


#: All known texts.
KNOWN = (*NOTICES, *full_texts())


#: Each known text holds one of these words, so only texts and lines that do are looked up. A caller's own texts may hold any.
HINT = r"(?i)licen[cs]e|spdx|creative commons|public domain|warrant"


def known_licences(spark: SparkSession, texts: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """``(digest, licence)`` of the given licence texts, one row for each digest."""
    return spark.createDataFrame(list(texts), "licence string, text string").groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))


def scan(docs: DataFrame, known: DataFrame | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licences found in each document: one row per whole text, and one per line that is a known notice or licence.

    ``line`` is 0 for the whole text, whose digest is always given, with a null licence if
    it is unknown, and the line's number from 1 for a notice. A line may be
    of any length, since full licences also stand on one. Null and empty texts have the
    digest of the empty text. Give ``known`` only as a table small enough
    to send to every task; the built-in one has a fixed size.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hint = HINT if known is None else ""
    known = known_licences(docs.sparkSession) if known is None else known
    lines = F.filter(F.transform(F.split(whole, "\n"), lambda line, k: F.struct((k + 1).alias("line"), line.alias("text"))), lambda e: e["text"].rlike(hint))
    units = F.when(whole.rlike(hint), F.concat(F.array(F.struct(F.lit(0).alias("line"), whole.alias("text"))), lines)).otherwise(F.array(F.struct(F.lit(0).alias("line"), whole.alias("text"))))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.explode(units).alias("unit"))
    rows = rows.select("doc_id", F.col("unit.line").alias("line"), digest(F.col("unit.text")).alias("digest"))
    return rows.join(F.broadcast(known), "digest", "left").where("line = 0 OR licence IS NOT NULL").select("doc_id", "line", "digest", "licence")
