"""Licence scan by sentence rules, in the way a reader recognises licence notices.

Known licence sentences are found in the normalised text, however its lines are wrapped; the sequence of
their identifiers is matched against ordered rules, the most specific first. SPDX lines name licences directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, in normal form: lower case, one space for every run of other characters than a-z and 0-9.
SENTENCES = {
    "MitTitle": ["mit license", "the mit license", "the mit license mit"],
    "MitNotice": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license", "distributed under the mit license"],
    "MitGrant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software"
        " without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "MitKeepNotice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "MitNoWarranty": [
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular"
        " purpose and noninfringement"
    ],
    "ApacheNotice": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        "this project is licensed under the apache license version 2 0",
        "released under the apache license version 2 0",
        "the asf licenses this file to you under the apache license version 2 0 the license",
        "the asf licenses this file to you under the apache license version 2 0",
    ],
    "ApacheComply": ["you may not use this file except in compliance with the license"],
    "ApacheCopy": ["you may obtain a copy of the license at", "you may obtain a copy of the license at http www apache org licenses license 2 0", "you may obtain a copy of the license at https www apache org licenses license 2 0"],
    "BsdGrant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ],
    "BsdSource": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "BsdBinary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials"
        " provided with the distribution"
    ],
    "BsdEndorse": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior"
        " written permission",
        "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "Gpl3Notice": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "released under the gnu general public license version 3",
    ],
    "Gpl2Notice": ["this work is licensed under the gnu general public license version 2", "licensed under the gnu general public license version 2"],
    "GplFree": ["this program is free software", "this library is free software", "this file is free software"],
    "Gpl3OrLater": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"
        " or at your option any later version"
    ],
    "Gpl2OrLater": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"
        " or at your option any later version"
    ],
    "Gpl2Only": [
        "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2 of the license",
    ],
    "Lgpl2OrLater": [
        "you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation either version 2 of the"
        " license or at your option any later version"
    ],
    "Lgpl21OrLater": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the"
        " license or at your option any later version"
    ],
    "Lgpl3OrLater": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the"
        " license or at your option any later version"
    ],
    "Agpl3OrLater": [
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the"
        " license or at your option any later version"
    ],
    "MplNotice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "IscGrant": [
        f"permission to use copy modify and {way} this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission"
        " notice appear in all copies"
        for way in ("distribute", "or distribute")
    ],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
    "CcByNotice": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "CcBySaNotice": ["licensed under cc by sa 4 0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "CcByNcNotice": ["licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "CcZero": ["licensed under cc0 1 0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
}

#: Licences by the identifiers that must follow each other; a match uses its sentences up, so longer rules stand first.
RULES = [
    ("MIT", ["MitGrant", "MitKeepNotice", "MitNoWarranty"]),
    ("MIT", ["MitGrant", "MitKeepNotice"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("Apache-2.0", ["ApacheNotice", "ApacheComply", "ApacheCopy"]),
    ("GPL-3.0-or-later", ["GplFree", "Gpl3OrLater"]),
    ("GPL-2.0-or-later", ["GplFree", "Gpl2OrLater"]),
    ("GPL-2.0-only", ["GplFree", "Gpl2Only"]),
    ("LGPL-2.0-or-later", ["GplFree", "Lgpl2OrLater"]),
    ("LGPL-2.1-or-later", ["GplFree", "Lgpl21OrLater"]),
    ("LGPL-3.0-or-later", ["GplFree", "Lgpl3OrLater"]),
    ("AGPL-3.0-or-later", ["GplFree", "Agpl3OrLater"]),
    ("MPL-2.0", ["MplNotice"]),
    ("ISC", ["IscGrant"]),
    ("Unlicense", ["Unlicense"]),
    ("Apache-2.0", ["ApacheNotice"]),
    ("MIT", ["MitNotice"]),
    ("MIT", ["MitTitle"]),
    ("GPL-3.0-only", ["Gpl3Notice"]),
    ("GPL-2.0-only", ["Gpl2Notice"]),
    ("CC-BY-4.0", ["CcByNotice"]),
    ("CC-BY-SA-4.0", ["CcBySaNotice"]),
    ("CC-BY-NC-4.0", ["CcByNcNotice"]),
    ("CC0-1.0", ["CcZero"]),
]

HINT = "(?i)licen[sc]|permi(t|ssion)|redistribut|copyright|free software|warrant|endorse|unencumbered"
"""Every known sentence has one of these; texts without them need no search."""
SENTENCE_END = r"(?<=[.!?:;])\s+|\n[^\p{L}\p{N}\n]*(?=\n)|\n(?=[^\p{L}\n]{0,9}\p{Lu}\p{Ll})"
"""White space after an end mark, a line without words, or a new line that begins like a sentence."""
OWNER = r"(?<=\|neither[ |]the[ |]name[ |]of[ |])(?:[a-z0-9]+[ |]){1,40}?(?=nor[ |]the[ |]names[ |]of[ |]its[ |]contributors)"
"""Whose name a notice protects; any name counts as "the copyright holder"."""
SPDX_NAME = "[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
SPDX_LINE = rf"(?i:SPDX-License-Identifier):[ \t]*(\(*{SPDX_NAME}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_NAME}\)*)*)"


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order.

    A known sentence begins and ends where a sentence may; inside it such places do not matter,
    because a wrapped line can begin with a capital and a notice can have semicolons.
    """
    forms = {form: name for name, some in SENTENCES.items() for form in some}
    known = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    longest_first = "|".join(form.replace(" ", "[ |]") for form in sorted(forms, key=len, reverse=True))
    marked = F.regexp_replace(F.lower(F.regexp_replace(text, SENTENCE_END, "\x01")), "[^a-z0-9\x01]+", " ")
    plain = F.regexp_replace(F.concat(F.lit("\x01"), marked, F.lit("\x01")), "[ \x01]*\x01[ \x01]*", "|")
    plain = F.regexp_replace(plain, OWNER, "the copyright holder ")
    found = F.regexp_extract_all(plain, F.lit(rf"(?<=\|)({longest_first})(?=\|)"), F.lit(1))
    return F.transform(found, lambda s: F.element_at(known, F.translate(s, "|", " ")))


def spdx_names(text: Column) -> Column:
    """The licences that the SPDX lines of a text name, without exceptions to them."""
    lines = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), " AND ")
    names = F.regexp_extract_all(F.regexp_replace(lines, rf"\sWITH\s+{SPDX_NAME}", ""), F.lit(f"({SPDX_NAME})"), F.lit(1))
    return F.filter(names, lambda name: ~name.isin("AND", "OR"))


def match_rules(ids: Column) -> Column:
    """The licences whose identifier sequences occur, each once, in the order of the rules."""
    steps = F.struct(F.concat(F.lit(","), F.array_join(ids, ",,"), F.lit(",")).alias("left"), F.expr("cast(array() as array<string>)").alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("," + ",,".join(sequence) + ",").alias("sequence")) for name, sequence in RULES])

    def step(state: Column, rule: Column) -> Column:
        found = F.when(F.contains(state["left"], rule["sequence"]), F.array_append(state["found"], rule["name"])).otherwise(state["found"])
        return F.struct(F.replace(state["left"], rule["sequence"], F.lit(",;,")).alias("left"), found.alias("found"))

    return F.array_distinct(F.aggregate(rules, steps, step)["found"])


def scan(docs: DataFrame) -> DataFrame:
    """The licences stated in every document (doc_id, text; other columns are ignored).

    Returns doc_id, licenses and sentences (identifiers in order, repeats included) for documents with at
    least one known licence sentence or SPDX line; equal rows are reported each. NULL and empty texts have none.
    """
    text = F.col("text")
    hinted = docs.where(text.rlike(HINT)).select("doc_id", sentence_ids(text).alias("sentences"), spdx_names(text).alias("spdx"))
    stated = hinted.where((F.size("sentences") > 0) | (F.size("spdx") > 0))
    return stated.select("doc_id", F.array_union(match_rules(F.col("sentences")), F.col("spdx")).alias("licenses"), "sentences")
