"""Licence scan: recognise licences from the sentences that state them.

Known sentences are sought where a sentence or line of the normalised text
begins, however the text is wrapped, and mapped to their identifiers.  The
sequence of identifiers is matched against ordered rules.  A rule that fits
takes its identifiers out, so a short rule after a long one cannot claim the
same sentences again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faqforge.llm.expressions import LookupIndex, let

# Sentences that state a licence by its name, after "licensed under", by identifier.  All text here is normalised: lower case,
# runs of other characters than letters and digits as one space.
NAMES = {
    "MIT": ["mit license", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "ISC": ["isc license", "isc"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "bsd 3 clause"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license 2 0", "epl 2 0"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "bsl 1 0"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license", "zlib"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
}
# Short and full name of the GNU licences, and the versions that they have.
GNU = {"GPL": ("gnu general public license", ("2.0", "3.0")), "LGPL": ("gnu lesser general public license", ("2.1", "3.0")),
       "AGPL": ("gnu affero general public license", ("3.0",))}
CREATIVE_COMMONS = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
                    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _plain(name: str) -> str:
    return re.sub("[^a-z0-9]+", " ", name.lower())


def _named_licences() -> dict[str, list[str]]:
    """``NAMES`` with the families of licences whose names follow a rule."""
    named = dict(NAMES)
    for short, (full, versions) in GNU.items():
        for version in versions:
            number = _plain(version).removesuffix(" 0")
            titles = [f"{full} version {number}", f"{full} v{number}", f"{short.lower()} v{number}", f"{short.lower()}v{number}", f"{short.lower()} {_plain(version)}"]
            later = [f"{t} {end}" for t in titles for end in ("or later", "or any later version", "or at your option any later version")]
            named[f"{short}-{version}-only"] = [*titles, f"{short.lower()} {_plain(version)} only"]
            named[f"{short}-{version}-or-later"] = later
    for short, full in CREATIVE_COMMONS.items():
        for version in CC_VERSIONS:
            title = f"creative commons {full} {_plain(version)}"
            named[f"CC-{short}-{version}"] = [f"cc {_plain(short)} {_plain(version)}", title, f"{title} license", f"{title} international license",
                                              f"{title} unported license"]
    return named


# Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "APACHE2_TERMS": ["you may not use this file except in compliance with the license"],
    "MIT_GRANT": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction including without limitation "
                  "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                  "permit persons to whom the software is furnished to do so subject to the following conditions"],
    "NOTICE_KEPT": ["the above copyright notice and this permission notice shall be included in all copies or substantial "
                    "portions of the software"],
    "ISC_GRANT": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD_GRANT": ["redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met"],
    "BSD_SOURCE": ["redistributions of source code must retain the above copyright notice this list of conditions and the "
                   "following disclaimer"],
    "BSD_BINARY": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                   "following disclaimer in the documentation and or other materials provided with the distribution"],
    "BSD_NAMES": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission"],
    "MPL2_FORM": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "CC0_WORK": ["this work is dedicated to the public domain under cc0 1 0"],
    "RESERVED": ["all rights reserved"],
}
NOTICES = {
    f"{short}-{version}-{which}_NOTICE": [
        f"this {thing} is free software you can redistribute it and or modify it under the terms of the {full} as published by the free software "
        f"foundation {clause.format(_plain(version).removesuffix(' 0'))}" for thing in ("program", "library") for clause in clauses]
    for short, (full, versions) in GNU.items() for version in versions
    for which, clauses in (("or-later", ["either version {} of the license or at your option any later version"]),
                           ("only", ["version {}", "version {} of the license"]))}
REFERENCES = {f"{licence}_REF": [f"licensed under {name}" for name in names] for licence, names in _named_licences().items()}
SENTENCES |= NOTICES | REFERENCES

# Licence and the identifiers that must stand in this order without a gap; earlier rules go first.
RULES = (
    ("Apache-2.0", ["Apache-2.0_REF", "APACHE2_TERMS"]),
    ("MIT", ["MIT_GRANT", "NOTICE_KEPT"]),
    ("MIT", ["MIT_REF"]),
    ("ISC", ["ISC_GRANT"]),
    ("BSD-3-Clause", ["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_NAMES"]),
    ("BSD-2-Clause", ["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"]),
    ("MPL-2.0", ["MPL2_FORM"]),
    ("CC0-1.0", ["CC0_WORK"]),
    *((name.rpartition("_")[0], [name]) for name in (*NOTICES, *REFERENCES)),
    ("All-Rights-Reserved", ["RESERVED"]),
)
# Every known sentence holds one of these, so texts without any need no further work.
TRIGGER = r"(?i)licen[sc]e|permi(?:ssion|tted)|warrant|redistribut|copyright|reserved|domain|(?:released|distributed|available)\s+under"
# Wordings that mean the same, brought to one form in a normalised text whose sentences begin after line feeds.
SAME_MEANING = (
    # The organisation named in a BSD notice.
    (r"(?<=\nneither[ \n]the[ \n]name[ \n]of[ \n])(?:[^ \n]+[ \n]){1,12}?(?=nor[ \n]the[ \n]names[ \n]of[ \n])", "the copyright holder "),
    (r"(?<=\n)spdx license identifier[ \n]", "licensed under "),
    (r"(?<=\n)(?:(?:this|the|all|our) (?:[^ \n]+ ){1,4}?(?:is|are) )?(?:dual )?(?:licensed|released|distributed|made available|available) under "
     r"(?:the terms of )?(?:the |an? )?", "licensed under "),
    (r"(?<=\nlicensed under [^\n]{1,99}) (?:see|read|check) [^\n]+", ""),
)


def _identifiers(text: Column, sentences: dict[str, list[str]]) -> Column:
    """Identifiers of the known sentences of a text, in its order.

    A sentence counts when it fills one or more whole lines or sentences of the
    text.  Of those that begin at the same place, the longest counts.
    """
    index = LookupIndex([(s, {"id": i}) for i, known in sentences.items() for s in known], "id string")
    longest_first = sorted({s for known in sentences.values() for s in known}, key=lambda s: (-len(s), s))
    wrapped = lambda known: "|".join("[ \n]".join(map(re.escape, s.split(" "))) for s in known)
    # Most sentences begin alike, so they are told apart only after that beginning.
    opening = "licensed under "
    named = [s.removeprefix(opening) for s in longest_first if s.startswith(opening)]
    known = wrapped(s for s in longest_first if not s.startswith(opening)) + (f"|licensed[ \n]under[ \n](?:{wrapped(named)})" if named else "")
    # Line feeds mark where lines and sentences end; all else between words becomes one space.
    normal = F.concat(F.lit("\n"), F.lower(text), F.lit("\n"))
    for pattern, mark in ((r"[.!?;:](?=\s)", "\n"), (r"[^\p{L}\p{N}\n]+", " "), (r" ?\n[ \n]*", "\n"), *SAME_MEANING):
        normal = F.regexp_replace(normal, pattern, mark)
    found = F.regexp_extract_all(normal, F.lit(f"(?<=\n)(?:{known})(?=\n)"), F.lit(0))
    return F.flatten(F.transform(found, lambda s: F.transform(index.find(F.translate(s, "\n", " ")), lambda entry: entry["id"])))


def _licences(ids: Column, rules: Column) -> Column:
    """Licences whose rules fit the sequence ``ids``, in rule order."""
    tagged = F.concat_ws("", F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))))
    start = F.struct(tagged.alias("left"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["ids"])
        return F.struct(F.when(fits, F.replace(state["left"], rule["ids"], F.lit("|"))).otherwise(state["left"]).alias("left"),
                        F.when(fits, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))

    return F.aggregate(rules, start, step, lambda state: F.array_distinct(state["found"]))


def scan_licences(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                  rules: tuple[tuple[str, list[str]], ...] = RULES) -> DataFrame:
    """Licences stated in each text of ``docs`` (``doc_id``, ``text``), one row per row.

    ``sentence_ids`` lists the recognised sentences in text order, wrapped ones
    included.  Null and empty texts state none.
    """
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in rules])
    text = F.col("text")
    ids = _identifiers(text, sentences)
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(F.coalesce(F.rlike(text, F.lit(TRIGGER)), F.lit(False)), ids).otherwise(none).alias("ids"))
    return found.select("doc_id", let(F.col("ids"), lambda i: F.when(F.size(i) > 0, _licences(i, table)).otherwise(none)).alias("licences"),
                        F.col("ids").alias("sentence_ids"))
