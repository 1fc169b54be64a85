"""Known licences in texts, by the digest of their canonical form.

Canonical texts are in lower case, without copyright statements and punctuation, with one spelling for words that have
several.  A digest of a whole text, and of each of its lines, is joined to those of known licence texts and notices.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifiers of licences and the names by which notices call them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: Wordings of notices around a name (an article before it is left out of the canonical form).
NOTICES = ["{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "This work is licensed under {}", "This project is licensed under {}"]
#: Short licence texts; the longer ones are files in licence_texts, named by identifier and, after a "+", by wording.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}
#: Equivalent spellings, as patterns over lower-case words, and the one that is kept.
SPELLINGS = {r"\blicence": "license", r"\bsub-licen[cs]e": "sublicense", r"\bnon-\s*": "non", r"\bversion\b|\bv(?=\d)": "", r"\bthe\b": ""}

#: Titles above licence texts, besides the names and the first paragraphs of the files.
TITLES = {
    "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttps://www.apache.org/licenses/"],
    "MIT": ["The MIT License (MIT)", "MIT License (MIT)", "The MIT License"],
    "ISC": ["The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "BSD License"],
}
#: What follows "copyright" in the running text of licences, where a line may start with it.
NO_OWNER = "also and are disclaimer doctrines holders? if in including interest law laws license licenses like line more notices? on or owners? ownership patent permission resulting similar software statements? then those treaty".split()


def spelt(text: str) -> str:
    text = text.lower()
    for pattern, kept in SPELLINGS.items():
        text = re.sub(pattern, kept, text)
    return text


def copyright_statement() -> str:
    """A pattern of the statement at the start of a line, up to a notice on the same line or the line's end."""
    starts = {spelt(n.format("")).strip() for n in NOTICES if n != "{}"} | {spelt(name) for names in NAMES.values() for name in names}
    notice = "|".join(r"[^\p{L}\p{N}\n]+".join(re.findall(r"\w+", start)) for start in sorted(starts))
    owned = rf"copyright\b(?![^\p{{L}}\p{{N}}\n]*(?:$|(?:{'|'.join(NO_OWNER)})\b))|\(c\)(?=[^\n]*\d{{4}})|©"
    return rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:(?:{owned})[^\n]*?(?:$|[^\p{{L}}\p{{N}}\n]+(?=(?:{notice})\b))|all rights reserved[^\p{{L}}\p{{N}}\n]*$)"


def canonical(text: Column) -> Column:
    """The text's lines in canonical form."""
    text = F.lower(text)
    for pattern, kept in SPELLINGS.items():
        text = F.regexp_replace(text, pattern, kept)
    text = F.regexp_replace(text, copyright_statement(), "")
    return F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r" ?\n\s*", "\n")


def digest_of_all(lines: Column) -> Column:
    return F.sha2(F.trim(F.translate(lines, "\n", " ")), 256)


def usual_forms(titles: list[str], text: str) -> set[str]:
    """The text under each title and under none, with and without the advice after its terms and clause numbers."""
    ends = {text, re.sub(r"(END OF TERMS AND CONDITIONS).*", r"\1", text, flags=re.S)}
    ends |= {re.sub(r"(?m)^ *\d\. ", "", t) for t in ends}
    return {f"{title}\n{t}" for title in ["", *titles] for t in ends}


def known_licences(spark: SparkSession) -> DataFrame:
    """license_id and text of the known licence texts, in their usual forms, and of the notices listed above."""
    known = [(i, "", text) for i, text in TEXTS.items()]
    for file in files(__package__).joinpath("licence_texts").iterdir():
        title, text = file.read_text("utf-8").strip().split("\n\n", 1)
        known.append((file.name.removesuffix(".txt").split("+")[0], title, text))
    texts = [(i, form) for i, title, text in known for form in usual_forms([title, *NAMES[i], *TITLES.get(i, [])], text)]
    notices = [(i, n.format(name)) for i, names in NAMES.items() for name in names for n in NOTICES]
    return spark.createDataFrame([*texts, *notices], "license_id string, text string")


def licences_in(documents: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, license_id (the licence that the whole text is, else null) and notices (licences that lines name, sorted).

    `known` has license_id and text.  A null or empty text has no licence.  Rows with the same doc_id are taken
    together, and rows without one are left out.
    """
    digests = known.select(digest_of_all(canonical(F.col("text"))).alias("digest"), F.col("license_id").alias("found")).where("found is not null").dropDuplicates(["digest"])
    lines = documents.where("doc_id is not null").select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("lines"))
    parts = F.transform(F.array_distinct(F.split("lines", "\n")), lambda line: F.struct(F.sha2(F.trim(line), 256).alias("digest"), F.lit(False).alias("whole")))
    parts = lines.select("doc_id", F.explode(F.array_append(parts, F.struct(digest_of_all(F.col("lines")).alias("digest"), F.lit(True).alias("whole")))).alias("part"))
    found = parts.select("doc_id", "part.*").join(digests, "digest", "left")
    return found.groupBy("doc_id").agg(F.max(F.when(F.col("whole"), F.col("found"))).alias("license_id"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("notices"))
